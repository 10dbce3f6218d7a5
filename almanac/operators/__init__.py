"""Reusable DataFrame operators."""

from almanac.operators.distribution import equal_width_histogram, gaussian_density
from almanac.operators.profile import profile_columns
from almanac.operators.ranking import global_rank, rank_large_groups, rank_within, top_n_per_group
from almanac.operators.scalars import attach
from almanac.operators.sessions import sessionize

__all__ = [
    "attach",
    "equal_width_histogram",
    "gaussian_density",
    "global_rank",
    "profile_columns",
    "rank_large_groups",
    "rank_within",
    "sessionize",
    "top_n_per_group",
]
