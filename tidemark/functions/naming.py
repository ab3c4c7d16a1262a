"""Legacy state layout: column names prefixed and folded, digests named ``current...``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import col
from tidemark.functions.digest import KEY_DIGEST, VALUE_DIGEST
from tidemark.spec import STATE_NAME_FOLD, STATE_NAME_PREFIX, ChangeSpec, RoleError, state_name

# Names of the two digest columns in the legacy state layout.
STORED_KEY_DIGEST = "currentkeyhash"
STORED_VALUE_DIGEST = "currentnonkeyhash"


def state_name_column(name: Column) -> Column:
    """:func:`tidemark.spec.state_name` as a column expression, for name tables."""
    return F.concat(F.lit(STATE_NAME_PREFIX), F.regexp_replace(name, STATE_NAME_FOLD, "_"))


def _layout(spec: ChangeSpec) -> dict[str, str]:
    mapping = {c: state_name(c) for c in spec.columns}
    folded = [n.lower() for n in mapping.values()]
    if len(set(folded)) != len(folded):
        raise RoleError(f"stored names collide: {sorted(mapping.values())}")
    mapping[KEY_DIGEST] = STORED_KEY_DIGEST
    mapping[VALUE_DIGEST] = STORED_VALUE_DIGEST
    return mapping


def to_state_layout(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Rename fingerprinted rows to the legacy stored names, in declared order then digests."""
    mapping = _layout(spec)
    present = [c for c in mapping if c in df.columns]
    return df.select(*[col(c).alias(mapping[c]) for c in present])


def from_state_layout(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Restore the declared names (and ``keyhash``/``nonkeyhash``) on legacy stored rows."""
    inverse = {v: k for k, v in _layout(spec).items()}
    present = [c for c in df.columns if c in inverse]
    missing = [c for c in spec.columns if state_name(c) not in df.columns]
    if missing:
        raise RoleError(f"stored rows lack declared columns {missing}")
    order = [state_name(c) for c in spec.columns] + [
        c for c in (STORED_KEY_DIGEST, STORED_VALUE_DIGEST) if c in present
    ]
    return df.select(*[col(c).alias(inverse[c]) for c in order])
