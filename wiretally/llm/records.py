"""Pack small integer records into binary bundles to avoid Spark's per-row shuffle overhead."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from wiretally.llm.arrays import is_run_start, pack_sequences

BUNDLE_SCHEMA = "target long, records binary"
INT64_BOUNDS = -(1 << 63), (1 << 63) - 1

Bounds = tuple[int, int]


@dataclass(frozen=True)
class RecordLayout:
    """A binary layout that stores each field in the fewest bytes its min/max bounds allow."""

    fields: Sequence[Bounds]

    @property
    def widths(self) -> list[int]:
        return [
            max(((upper - lower).bit_length() + 7) // 8, 1)
            for lower, upper in self.fields
        ]

    @property
    def size(self) -> int:
        return sum(self.widths)

    def bundle(self, targets: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Pack the records into one `BUNDLE_SCHEMA` row per distinct target."""
        records = np.empty(len(targets), [("", f"V{width}") for width in self.widths])
        for name, column, (lower, _) in zip(
            records.dtype.names, columns, self.fields, strict=True
        ):
            values = (column - lower).astype("<i8", copy=False)
            records[name] = np.ndarray(
                len(values), records.dtype[name], values, strides=8
            )
        order = np.argsort(targets)
        starts = np.flatnonzero(is_run_start(targets[order]))
        bundles = pack_sequences(
            records.view(f"V{self.size}").take(order), np.append(starts, len(order))
        )
        return pa.table(
            {"target": targets[order[starts]], "records": bundles.cast(pa.binary())}
        )

    def columns(self, bundles: pa.Table) -> list[np.ndarray]:
        """Unpack all records in the bundles into one array per field."""
        data = b"".join([*bundles["records"].to_numpy(), bytes(self.size + 8)])
        num_records = (len(data) - 8) // self.size - 1
        field_specs = zip(accumulate(self.widths, initial=0), self.widths, self.fields)
        return [
            (
                np.ndarray(num_records, "<u8", data, offset, self.size) & 256**width - 1
            ).view(np.int64)
            + lower
            for offset, width, (lower, _) in field_specs
        ]
