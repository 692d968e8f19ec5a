"""Column expressions shared by the operators.

All helpers return built-in Spark column expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from taskledger.functions.text import (
    canonical, ci_key, guid_or_null, is_guid, md5_guid, name_key, strip_bom,
)
from taskledger.functions.time import (
    boundary_seconds, epoch_micros, hhmmss_int, instant, normalize_time, seconds_of_day,
)
from taskledger.functions.json import (
    has_property, is_json, is_json_object, json_map, json_objects, lower_keys, property_value,
)
