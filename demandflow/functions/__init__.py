"""Column expressions shared by the operators; all run JVM-side inside codegen."""

from demandflow.functions.text import clean_id, clean_zip, region_of_zip, clean_city, clean_state, route_id, route_part
from demandflow.functions.time import week_start, parse_timestamp_text, add_freq_steps, calendar_columns
from demandflow.functions.draws import keyed_hash_int, keyed_uniform, keyed_normal

__all__ = [
    "clean_id", "clean_zip", "region_of_zip", "clean_city", "clean_state", "route_id", "route_part",
    "week_start", "parse_timestamp_text", "add_freq_steps", "calendar_columns",
    "keyed_hash_int", "keyed_uniform", "keyed_normal",
]
