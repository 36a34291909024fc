"""Shared fragments of the reference SQL (DuckDB dialect) kept beside the queries.

The reference SQL states what each query returns, over the tables registered
as views under their own names; tests compare the Spark jobs with it.
"""

# The two reference APs as an SQL list.
REFERENCE_AP_LIST = "('00:21:26:00:10:A3', '00:21:26:00:14:C3')"

# Unix seconds in the first 8 hex digits of _id, and the event time from it.
EVENT_SECONDS = "(('0x' || substr(_id, 1, 8))::BIGINT)"
EVENT_TIME = f"make_timestamp({EVENT_SECONDS} * 1000000)"


def set_map(col: str) -> str:
    """Map from each distinct non-null value of ``col`` to '' (empty map when none)."""
    return (f"coalesce(map_from_entries(list(DISTINCT {{'key': {col}, 'value': ''}}) "
            f"FILTER (WHERE {col} IS NOT NULL)), MAP {{}}::MAP(VARCHAR, VARCHAR))")


def sorted_set(col: str) -> str:
    """Sorted list of the distinct non-null values of ``col`` (empty list when none)."""
    return f"coalesce(list_sort(list(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL)), []::VARCHAR[])"


# Well-formed MAC: six pairs of hex digits joined by ':' with nothing around it.
WELLFORMED_MAC_RE = "'^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}$'"
