"""Which stored procedures a piece of SQL text calls."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# A string, a quoted name, a word or another character; a text that ends inside quotes ends its token.
_TOKEN = re.compile(r"""(?P<string>[Nn]?'(?:[^']|'')*(?:'|$))|\[(?P<bracketed>(?:[^\]]|\]\])*)(?:\]|$)|"(?P<quoted>(?:[^"]|"")*)(?:"|$)"""
                    r"""|(?P<word>[\w@#$]+)|(?P<other>.)""", re.DOTALL)
_BLANK = re.compile(r"\s+|--[^\n]*")
_COMMENT_MARK = re.compile(r"/\*|\*/")


def _tokens(sql: str) -> Iterator[tuple[str, str]]:
    """Kind and text of every token: ``name`` (quoted, marks removed), ``word``, ``string`` or ``other``."""
    at = 0
    while at < len(sql):
        if blank := _BLANK.match(sql, at):
            at = blank.end()
        elif sql.startswith("/*", at):
            depth = 0
            for mark in _COMMENT_MARK.finditer(sql, at):
                depth += 1 if mark.group() == "/*" else -1
                at = mark.end()
                if not depth:
                    break
            if depth:
                return
        else:
            token = _TOKEN.match(sql, at)
            kind, at = token.lastgroup, token.end()
            if kind == "bracketed":
                yield "name", token[kind].replace("]]", "]")
            elif kind == "quoted":
                yield "name", token[kind].replace('""', '"')
            else:
                yield kind, token[kind]


def called_procedures(sql: str) -> list[str]:
    """Names of the procedures that ``exec`` or ``execute`` calls, in order: lower-cased, unquoted, parts joined by dots."""
    tokens, calls, at = [*_tokens(sql), *[("end", "")] * 2], [], 0

    def named(i: int) -> bool:
        return tokens[i][0] == "name" or tokens[i][0] == "word" and not tokens[i][1].startswith("@")

    while at < len(tokens) - 2:
        kind, text = tokens[at]
        at += 1
        if kind != "word" or text.lower() not in ("exec", "execute"):
            continue
        if tokens[at][1].startswith("@") and tokens[at + 1] == ("other", "="):
            at += 2
        if not named(at) or tokens[at][0] == "word" and tokens[at][1].lower() == "as":
            continue
        parts = [tokens[at][1]]
        at += 1
        while len(parts) < 4 and tokens[at] == ("other", "."):
            dots = 1
            while tokens[at + dots] == ("other", "."):
                dots += 1
            if not named(at + dots) or len(parts) + dots > 4:
                break
            parts += [""] * (dots - 1) + [tokens[at + dots][1]]
            at += dots + 1
        calls.append(".".join(parts).lower())
    return calls


def procedure_calls(sql: str) -> Column:
    """``called_procedures`` of a text column; none for null."""
    @pandas_udf("array<string>")
    def calls(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([called_procedures(text) for text in texts], dtype="object")

    return calls(F.coalesce(F.col(sql), F.lit("")))
