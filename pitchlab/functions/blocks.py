"""Pack bounded sparse matrix blocks into single rows and run label propagation per block."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARRAY_ELEMENT_TYPES = {
    "row_ids": "bigint",
    "column_ids": "bigint",
    "rows": "int",
    "columns": "int",
    "values": "double",
}
PACKED_BLOCK_SCHEMA = ", ".join(
    [
        "block bigint",
        *(f"`{name}` array<{dtype}>" for name, dtype in _ARRAY_ELEMENT_TYPES.items()),
    ]
)
LABEL_CHOICES_SCHEMA = "partner_id bigint, label bigint, own_pull double, best_pull double, best_label bigint"


def pack(entries: pa.Table) -> pa.Table:
    """Pack (block, row id, column id, value) entries into one ``PACKED_BLOCK_SCHEMA`` row.

    Entries are stored in coordinate (COO) format, as indices into the block's sorted ids.
    """
    row_ids, rows = np.unique_inverse(entries[1].to_numpy())
    column_ids, columns = np.unique_inverse(entries[2].to_numpy())
    order = np.lexsort((columns, rows))
    indices = rows[order].astype(np.int32), columns[order].astype(np.int32)
    arrays = row_ids, column_ids, *indices, entries[3].to_numpy()[order]
    list_arrays = (pa.ListArray.from_arrays([0, len(array)], array) for array in arrays)
    return pa.table([entries[0][:1], *list_arrays], ["block", *_ARRAY_ELEMENT_TYPES])


def unpack_block(block: pa.Table) -> list[np.ndarray]:
    """Return the five arrays of a packed block, which are empty if the table has no rows."""
    return [
        block[name].combine_chunks().flatten().to_numpy()
        for name in _ARRAY_ELEMENT_TYPES
    ]


def choose_labels(labels: pa.Table, block: pa.Table) -> pa.Table:
    """Return each row's current and best label by summed edge weight; ties go to the highest label.

    Args:
        labels: The ``player_id`` and ``label`` of each column. Every row id is also a column id.
    """
    row_ids, column_ids, rows, columns, values = unpack_block(block)
    label_ids, codes = np.unique_inverse(
        labels.sort_by("player_id")["label"].to_numpy()
    )
    keys, key_idx = np.unique_inverse(
        rows.astype(np.int64) * len(label_ids) + codes[columns]
    )
    weights = np.bincount(key_idx, values)
    row_offsets = np.arange(len(row_ids)) * len(label_ids)
    current_codes = codes[np.searchsorted(column_ids, row_ids)]
    order = np.lexsort((weights, keys // len(label_ids)))
    best_idx = order[np.searchsorted(keys, row_offsets + len(label_ids)) - 1]
    return pa.table(
        {
            "partner_id": row_ids,
            "label": label_ids[current_codes],
            "own_pull": weights[np.searchsorted(keys, row_offsets + current_codes)],
            "best_pull": weights[best_idx],
            "best_label": label_ids[keys[best_idx] % len(label_ids)],
        }
    )
