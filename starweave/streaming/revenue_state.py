"""State of the streaming daily revenue, kept per block of invoices.

Kept apart from the Spark plan code: Python workers import only this
module (pandas and the standard library) to run the state function.

The state key is a channel and a block of consecutive invoice ids, so one
call folds the rows of many invoices (the per-call cost of moving data
between the JVM and pandas is shared) while the state of a key stays
bounded by the block size.  Within the state, each invoice keeps its latest
header and the latest row of each of its lines; a correction retracts the
line's old contribution and adds the new one.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

# Consecutive invoice ids sharing one state key.
INVOICE_BLOCK = 64
DELTA_COLUMNS = ("source_system", "sale_date", "d_lines", "d_quantity", "d_quantity_n", "d_revenue", "d_revenue_n")
_ZERO = decimal.Decimal(0)


def _missing(value) -> bool:
    # None, NaN and NaT are the forms a missing value takes in pandas columns.
    return value is None or value != value


def _newer(stamp, old) -> bool:
    if _missing(old):
        return True
    if _missing(stamp):
        return False
    return stamp > old


class _Block:
    """Latest invoice headers and line rows of one block, with contributions per invoice."""

    def __init__(self, state: GroupState):
        self.invoices: dict = {}  # invoice id -> (stamp, sale date)
        self.lines: dict = {}  # line id -> (invoice id, stamp, quantity, amount)
        self.by_invoice: dict = {}  # invoice id -> set of line ids
        if state.exists:
            inv_ids, inv_stamps, inv_dates, line_inv, line_ids, stamps, qtys, amounts = state.get
            self.invoices = {i: (s, d) for i, s, d in zip(inv_ids, inv_stamps, inv_dates)}
            for inv, lid, s, q, a in zip(line_inv, line_ids, stamps, qtys, amounts):
                self.lines[lid] = (inv, s, q, a)
                self.by_invoice.setdefault(inv, set()).add(lid)

    def contribution(self, invoice_id) -> tuple | None:
        """(sale date, lines, quantity, quantity count, revenue, revenue count) of one invoice."""
        head = self.invoices.get(invoice_id)
        if head is None or _missing(head[1]):
            return None
        n, qty, qty_n, rev, rev_n = 0, 0, 0, _ZERO, 0
        for lid in self.by_invoice.get(invoice_id, ()):
            _, _, q, a = self.lines[lid]
            n += 1
            if not _missing(q):
                qty += int(q)
                qty_n += 1
            if not _missing(a):
                rev += decimal.Decimal(a)
                rev_n += 1
        return (head[1], n, qty, qty_n, rev, rev_n)

    def add_invoice(self, invoice_id, stamp, sale_date) -> None:
        head = self.invoices.get(invoice_id)
        if head is None or _newer(stamp, head[0]):
            self.invoices[invoice_id] = (stamp, None if _missing(sale_date) else sale_date)

    def add_line(self, invoice_id, line_id, stamp, qty, amount) -> None:
        old = self.lines.get(line_id)
        if old is None or _newer(stamp, old[1]):
            if old is not None and old[0] != invoice_id:
                self.by_invoice.get(old[0], set()).discard(line_id)
            self.lines[line_id] = (invoice_id, stamp, None if _missing(qty) else int(qty), None if _missing(amount) else amount)
            self.by_invoice.setdefault(invoice_id, set()).add(line_id)

    def save(self, state: GroupState) -> None:
        inv = list(self.invoices.items())
        lines = list(self.lines.items())
        state.update(
            (
                [i for i, _ in inv],
                [v[0] for _, v in inv],
                [v[1] for _, v in inv],
                [v[0] for _, v in lines],
                [lid for lid, _ in lines],
                [v[1] for _, v in lines],
                [v[2] for _, v in lines],
                [v[3] for _, v in lines],
            )
        )


def revenue_state_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new invoice and line rows into one block's state; emit the change in revenue per date."""
    source_system = key[0]
    block = _Block(state)
    before: dict = {}
    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("kind", "invoice_id", "stamp", "sale_date", "invoice_line_id", "quantity", "amount")]
        for kind, invoice_id, stamp, day, line_id, qty, amount in zip(*cols):
            invoice_id = int(invoice_id)
            if invoice_id not in before:
                before[invoice_id] = block.contribution(invoice_id)
            if kind == "invoice":
                block.add_invoice(invoice_id, stamp, day)
            else:
                old = block.lines.get(int(line_id))
                if old is not None and old[0] != invoice_id and old[0] not in before:
                    before[old[0]] = block.contribution(old[0])
                block.add_line(invoice_id, int(line_id), stamp, qty, amount)
    block.save(state)
    totals: dict = {}
    for invoice_id, old in before.items():
        for sign, part in ((-1, old), (1, block.contribution(invoice_id))):
            if part is None:
                continue
            acc = totals.setdefault(part[0], [0, 0, 0, _ZERO, 0])
            for i in range(5):
                acc[i] += sign * part[i + 1]
    rows = [(source_system, day, *acc) for day, acc in totals.items() if any(acc)]
    if rows:
        yield pd.DataFrame(rows, columns=list(DELTA_COLUMNS))
