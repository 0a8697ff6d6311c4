"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from shoplytics.functions.text import id_tokens, is_blank, not_blank
from shoplytics.functions.times import (
    date_of_epoch_ms,
    floor_epoch_ms,
    parse_action_time,
    strict_action_time_ok,
)
from shoplytics.functions.render import ranked_pairs_json

__all__ = [
    "id_tokens", "is_blank", "not_blank", "date_of_epoch_ms", "floor_epoch_ms",
    "parse_action_time", "strict_action_time_ok", "ranked_pairs_json",
]
