"""Column roles of a snapshot table.

Every column of a snapshot has one role: it identifies the row (key), it is
compared between runs (compared), or it is carried along without being
compared (ignored).  A column declared both key and ignored counts as ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Column names that the digest columns and the legacy state layout use, so a
# user column may not carry them (compared ignoring case).
RESERVED_NAMES = ("keyhash", "nonkeyhash", "currentkeyhash", "currentnonkeyhash")

# Legacy state layout: each column is stored as this prefix followed by its name,
# with every run of ASCII white space or , ; { } ( ) folded into one underscore.
STATE_NAME_PREFIX = "PCP"
STATE_NAME_FOLD = r"[\s,;{}()]+"
_FOLD = re.compile(STATE_NAME_FOLD, re.ASCII)


def state_name(name: str) -> str:
    """Name of a user column in the legacy state layout (``Qty in Stock`` -> ``PCPQty_in_Stock``)."""
    return STATE_NAME_PREFIX + _FOLD.sub("_", name)


class RoleError(ValueError):
    """The declared column roles cannot drive a correct change capture."""


@dataclass(frozen=True)
class ChangeSpec:
    """Declared columns of a snapshot, in order, with their roles.

    ``keys`` and ``ignored`` hold the declared flags; the effective roles are
    :attr:`key_columns`, :attr:`compared_columns` and :attr:`ignored_columns`.
    ``types`` optionally holds a Spark SQL type per column, used when text input
    is conformed to the declared schema.
    """

    columns: tuple[str, ...]
    keys: tuple[str, ...] = ()
    ignored: tuple[str, ...] = ()
    types: tuple[str, ...] | None = None

    @classmethod
    def of(cls, columns, keys=(), ignored=(), types=None) -> "ChangeSpec":
        columns = tuple(columns)
        unknown = [c for c in (*keys, *ignored) if c not in columns]
        if unknown:
            raise RoleError(f"roles name undeclared columns: {unknown}")
        if len(set(columns)) != len(columns):
            raise RoleError(f"a column is declared twice: {columns}")
        if types is not None and len(types) != len(columns):
            raise RoleError("types must give one type per column")
        return cls(columns, tuple(keys), tuple(ignored), tuple(types) if types is not None else None)

    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c in self.keys and c not in self.ignored)

    @property
    def ignored_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c in self.ignored)

    @property
    def compared_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys and c not in self.ignored)

    @property
    def non_key_columns(self) -> tuple[str, ...]:
        key = set(self.key_columns)
        return tuple(c for c in self.columns if c not in key)

    def type_of(self, column: str) -> str:
        if self.types is None:
            return "string"
        return self.types[self.columns.index(column)]

    def faults(self) -> list[tuple[str, str | None]]:
        """Problems of the declaration as ``(problem, column)`` pairs.

        ``no_key``: no column is key without being ignored.  ``key_and_ignored``:
        a column carries both flags (it counts as ignored).  ``reserved_name``: a
        name equal, ignoring case, to a digest or legacy-state column.
        ``name_collision``: two columns share a legacy state name ignoring case;
        each column involved is reported.
        """
        found: list[tuple[str, str | None]] = []
        if not self.key_columns:
            found.append(("no_key", None))
        found += [("key_and_ignored", c) for c in self.columns if c in self.keys and c in self.ignored]
        found += [("reserved_name", c) for c in self.columns if c.lower() in RESERVED_NAMES]
        folded = [state_name(c).lower() for c in self.columns]
        found += [("name_collision", c) for c, f in zip(self.columns, folded) if folded.count(f) > 1]
        return found

    def blocking_faults(self) -> list[tuple[str, str | None]]:
        """Faults that make a capture wrong; a column both key and ignored is allowed."""
        return [f for f in self.faults() if f[0] != "key_and_ignored"]

    def validate(self) -> "ChangeSpec":
        bad = self.blocking_faults()
        if bad:
            raise RoleError(f"faulty column roles: {bad}")
        return self


def spec_from_roles(role_specs: DataFrame, source: str) -> ChangeSpec:
    """Read one source's declaration from a role table.

    The table has one row per column: ``source``, ``position``, ``column_name``,
    ``data_type``, ``is_key``, ``is_ignored``.  It is configuration, a handful of
    rows per source, so it is collected to build the column expressions.
    """
    rows = (
        role_specs.where(role_specs["source"] == source)
        .select("position", "column_name", "data_type", "is_key", "is_ignored")
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise RoleError(f"no columns declared for source {source!r}")
    columns = [r["column_name"] for r in rows]
    return ChangeSpec(
        columns=tuple(columns),
        keys=tuple(r["column_name"] for r in rows if r["is_key"]),
        ignored=tuple(r["column_name"] for r in rows if r["is_ignored"]),
        types=tuple(r["data_type"] for r in rows),
    )
