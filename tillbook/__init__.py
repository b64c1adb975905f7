"""tillbook: daily point-of-sale collection reports as Spark DataFrame jobs.

The library answers one question for a restaurant chain's sales documents:
for these dates and branches, how much did each sales channel take, and how
was it paid?  Six report rule sets (allocation, precedence, residual,
pos_only and two ledgers) are expressed as lazy DataFrame plans built from
Spark's own functions, plus batch loaders, per-branch-per-day rollups and a
streaming job that keeps daily totals current as invoice versions arrive.
"""

from tillbook.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
