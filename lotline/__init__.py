"""lotline: a Spark-native property-roll build and the reports served from it.

Raw supplemental and assessment rolls plus a paged coordinate download go in;
three published tables come out (``properties``, ``owners``, ``map_dots``),
and every report, search and lookup runs as a DataFrame job over them.
"""

from lotline.config import DEFAULT_RULES, RollRules

__all__ = ["DEFAULT_RULES", "RollRules"]
