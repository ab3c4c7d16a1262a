"""Plain Python statements of what the jobs compute, used as brute-force references."""

import csv
import io


def chain(snapshots, columns, keys, compared):
    """Sequential capture runs over ``[(run, [row tuple, ...]), ...]``; yields (run, changes, state)."""
    at = {c: i for i, c in enumerate(columns)}
    kidx, vidx = [at[c] for c in keys], [at[c] for c in compared]
    state = {}
    for run, lines in snapshots:
        snap = {tuple(r[i] for i in kidx): r for r in set(lines)}
        out, nxt = [], {}
        for key, row in snap.items():
            old = state.get(key)
            if old is None:
                out.append(("insert", row))
                nxt[key] = row
            elif tuple(old[i] for i in vidx) != tuple(row[i] for i in vidx):
                out.append(("update", row))
                nxt[key] = row
            else:
                nxt[key] = old
        out += [("delete", old) for key, old in state.items() if key not in snap]
        state = nxt
        yield run, out, dict(state)


def csv_files(lines):
    """Records of each file from ``(file_name, line_no, line)`` rows, read by Python's csv module."""
    files = {}
    for name, no, text in sorted(lines):
        files.setdefault(name, []).append((no, text))
    out = {}
    for name, numbered in files.items():
        cleaned = [t[:-1] if t.endswith("\r") else t for _, t in numbered]
        cleaned[0] = cleaned[0].lstrip("\ufeff")
        text = "\n".join(cleaned)
        reader = csv.reader(io.StringIO(text, newline=""))
        records = []
        line_starts = []
        offset = 0
        for no, t in zip([n for n, _ in numbered], cleaned):
            line_starts.append((offset, no))
            offset += len(t) + 1
        quotes = 0
        first_line = {}
        for (start, no), t in zip(line_starts, cleaned):
            if quotes % 2 == 0:
                first_line[len(first_line)] = no
            quotes += t.count('"')
        for i, fields in enumerate(reader):
            records.append((first_line[i], [f if f != "" else None for f in fields]))
        out[name] = records
    return out
