"""Generic DataFrame operators reused by the jobs in ``tradeworks.plans``."""

from tradeworks.operators.maintenance import apply_defaults, delete_where, evolve, touch
from tradeworks.operators.ordered import running_sums, sequence_numbers
from tradeworks.operators.relational import (cascade_delete, first_per_group, matched,
                                             replace_children, src, update_from, upsert)

__all__ = ["apply_defaults", "cascade_delete", "delete_where", "evolve", "touch", "first_per_group", "matched", "replace_children", "running_sums",
           "sequence_numbers", "src", "update_from", "upsert"]
