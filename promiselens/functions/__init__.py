"""Column-expression helpers shared by the operators (all native Catalyst expressions)."""

from promiselens.functions.columns import (
    clean_date,
    digits_only,
    figures,
    mean_half_even,
    norm_two_sided_p,
    pct,
    ratio,
    round_half_even,
    sha256_hex,
    stable_hash_int,
    text_list,
    title_case,
    trimmed,
)
from promiselens.functions.joins import attach_single_row
from promiselens.functions.ordering import number_rows

__all__ = [
    "attach_single_row",
    "clean_date",
    "digits_only",
    "figures",
    "mean_half_even",
    "norm_two_sided_p",
    "number_rows",
    "pct",
    "ratio",
    "round_half_even",
    "sha256_hex",
    "stable_hash_int",
    "text_list",
    "title_case",
    "trimmed",
]
