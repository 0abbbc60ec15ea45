"""Column expressions shared by the operators and jobs."""

from linkrank.functions.numbers import java_double_string
from linkrank.functions.update import damped_rank
from linkrank.functions.hosts import normalized_host
from linkrank.functions.events import normalized_action

__all__ = ["java_double_string", "damped_rank", "normalized_host", "normalized_action"]
