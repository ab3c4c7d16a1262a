"""What several test modules share: the data folder and order-free comparison of frames."""

import io
import os
from contextlib import redirect_stdout

DATA_DIR = os.environ["TEST_DATA_DIR"]


def rows(df):
    """Rows as sorted tuples, for order-insensitive comparison."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plan_nodes(df, *texts):
    """How many nodes of the plan of ``df`` have all ``texts`` in their description."""
    plan = io.StringIO()
    with redirect_stdout(plan):
        df.explain("formatted")
    return sum(all(text in node for text in texts) for node in plan.getvalue().split("\n\n"))
