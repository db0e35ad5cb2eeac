"""Column expressions shared by every job: text-to-number casts and derived flags."""

from civicflow.functions.casts import (
    diplomat_flag,
    integer_text,
    lenient_int,
    strict_cast,
    strict_int,
    strict_long,
)

__all__ = ["diplomat_flag", "integer_text", "lenient_int", "strict_cast", "strict_int", "strict_long"]
