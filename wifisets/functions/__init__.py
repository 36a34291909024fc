"""Column -> Column helpers, all built from Spark's own functions (JVM-side, codegen'd)."""

from wifisets.functions.docs import json_doc, set_to_map
from wifisets.functions.ids import (event_day, event_hour, event_month, event_seconds,
                                    event_time)

__all__ = [
    "event_seconds", "event_time", "event_day", "event_hour", "event_month",
    
    "set_to_map", "json_doc",
]
