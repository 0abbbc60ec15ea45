"""The damped random-surfer update."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAMPING = 0.85  # probability of following a link; 1 - DAMPING is the random jump


def damped_rank(inflow: Column | str, n: int, dangling_mass: float,
                damping: float = DAMPING) -> Column:
    """``(1 - d)/N + d * (inflow + D/N)``; a null inflow (no in-links) counts as 0.

    ``N`` and ``D`` are scalars of the current round and enter the plan as literals.
    """
    inflow = F.col(inflow) if isinstance(inflow, str) else inflow
    if n <= 0:
        return F.lit(None).cast("double")
    jump = (1.0 - damping) / n
    return F.lit(jump) + F.lit(damping) * (F.coalesce(inflow, F.lit(0.0)) + F.lit(dangling_mass / n))


def restarted_rank(inflow: Column | str, restart: Column, dangling_mass: Column | float, damping: float = DAMPING) -> Column:
    """``d * inflow + (1 - d + d*D) * restart``: jumps and the dangling mass go to each vertex by its ``restart`` part.

    With ``restart = 1/N`` everywhere this is :func:`damped_rank`.
    """
    inflow = F.col(inflow) if isinstance(inflow, str) else inflow
    mass = dangling_mass if isinstance(dangling_mass, Column) else F.lit(dangling_mass)
    return F.lit(damping) * F.coalesce(inflow, F.lit(0.0)) + (F.lit(1.0 - damping) + F.lit(damping) * mass) * restart
