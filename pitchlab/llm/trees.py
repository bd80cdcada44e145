"""Convert MLlib decision trees to SQL expressions that can be used anywhere in a query."""

import re
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel


def tree_to_sql(
    tree: DecisionTreeClassificationModel, feature_exprs: Sequence[str]
) -> str:
    """Build a SQL expression for the tree's predicted class from its features' SQL expressions."""
    lines = (line.strip() for line in tree.toDebugString.splitlines()[1:])

    def parse_node() -> str:
        line = next(lines)
        if line.startswith("Predict: "):
            return str(round(float(line.removeprefix("Predict: "))))
        feature_idx, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left_sql = parse_node()
        next(lines)
        return f"if({feature_exprs[int(feature_idx)]} <= {threshold}D, {left_sql}, {parse_node()})"

    return parse_node()
