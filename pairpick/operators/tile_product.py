"""Task-level kernels for the blocked matrix product: pack matrix columns and multiply one tile.

The module is shipped to the executors with each job, so it imports nothing else from the library.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Users are processed in small batches so that their terms fit in the CPU cache.
BATCH_TERMS = 60_000
# Terms are summed in a dense array unless the ratio of slots to terms exceeds this threshold.
DENSE_RATIO = 8
# A column's values are serialized as the last (narrowest) of these dtypes that is lossless.
NUMBER_TYPES = tuple(map(np.dtype, ("<f8", "<f4", "u1")))


def distinct_rows(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def pack_columns(cells: pa.Table, requests: pa.Table, sums: list[str]) -> pa.Table:
    """Return one row per ``item_b, stripe`` key present in both ``cells`` and ``requests``.

    Each row holds parallel lists of ``item_a`` and each sum's factors, plus the requesting
    ``blocks``.
    """
    keys = ["item_b", "stripe"]

    def collect_lists(rows: pa.Table, names: list[str]) -> pa.Table:
        return rows.group_by(keys, use_threads=False).aggregate(
            [(n, "list") for n in names]
        )

    def index_keys(rows: pa.Table, name: str) -> pa.Table:
        return rows.select(keys).append_column(name, pa.array(np.arange(len(rows))))

    columns = collect_lists(cells, ["item_a", *sums])
    grouped_requests = collect_lists(requests, ["block"])
    joined = index_keys(columns, "column").join(
        index_keys(grouped_requests, "request"),
        keys,
        join_type="inner",
        use_threads=False,
    )
    return pa.table(
        {
            **{key: joined[key] for key in keys},
            **{
                name: columns[f"{name}_list"].take(joined["column"])
                for name in ["item_a", *sums]
            },
            "blocks": grouped_requests["block_list"].take(joined["request"]),
        }
    )


def encode_columns(columns: pa.Table, sums: list[str]) -> pa.Table:
    """Serialize the id and factor lists of packed columns, so Spark copies them as opaque bytes.

    ``item_a`` holds the concatenated ids, ``height`` their count and ``widths`` their byte lengths.
    """
    column_lengths = pc.list_value_length(columns["item_a"]).to_numpy()
    ids = pc.list_flatten(columns["item_a"]).cast(pa.large_string())
    id_lengths = pc.binary_length(ids).combine_chunks().to_numpy()
    return pa.table(
        {
            **{name: columns[name] for name in ("item_b", "stripe", "blocks")},
            "height": column_lengths,
            "widths": _downcast_and_encode(id_lengths, column_lengths),
            "item_a": _build_binary_array(
                _joined(ids),
                _lengths_to_offsets(id_lengths)[_lengths_to_offsets(column_lengths)],
            ),
            **{
                n: _downcast_and_encode(
                    pc.list_flatten(columns[n]).to_numpy(), column_lengths
                )
                for n in sums
            },
        }
    )


def decode_columns(columns: pa.Table, sums: list[str]) -> pa.Table:
    """Deserialize :func:`encode_columns` output into ``item_b`` and the id and factor lists."""
    column_lengths = columns["height"].to_numpy()
    ids = _build_binary_array(
        _joined(columns["item_a"]),
        _lengths_to_offsets(_decode_and_upcast(columns["widths"], column_lengths)),
    )
    cells = {
        "item_a": ids.view(pa.large_string()).cast(columns["item_b"].type),
        **{name: _decode_and_upcast(columns[name], column_lengths) for name in sums},
    }
    lists = {
        n: pa.LargeListArray.from_arrays(_lengths_to_offsets(column_lengths), v)
        for n, v in cells.items()
    }
    return pa.table({"item_b": columns["item_b"], **lists})


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _joined(values: pa.ChunkedArray) -> np.ndarray:
    combined = values.cast(pa.large_binary()).combine_chunks()
    as_list = pa.LargeListArray.from_arrays([0, len(combined)], combined)
    return np.frombuffer(
        pc.binary_join(as_list, pa.scalar(b"", combined.type))[0].as_buffer(), "u1"
    )


def _downcast_and_encode(values: np.ndarray, column_lengths: np.ndarray) -> pa.Array:
    offsets = _lengths_to_offsets(column_lengths)
    packed = _build_binary_array(values.astype(NUMBER_TYPES[0]), offsets)
    for dtype in NUMBER_TYPES[1:]:
        with np.errstate(all="ignore"):
            downcast = values.astype(dtype)
        is_lossless = np.logical_and.reduceat(downcast == values, offsets[:-1])
        packed = pc.if_else(is_lossless, _build_binary_array(downcast, offsets), packed)
    return packed


def _decode_and_upcast(
    packed: pa.ChunkedArray, column_lengths: np.ndarray
) -> np.ndarray:
    itemsizes = pc.binary_length(packed).to_numpy() // column_lengths
    values = np.empty(column_lengths.sum())
    for dtype in NUMBER_TYPES:
        if (has_dtype := itemsizes == dtype.itemsize).any():
            values[np.repeat(has_dtype, column_lengths)] = _joined(
                packed.filter(has_dtype)
            ).view(dtype)
    return values


def multiply_tile(
    ratings: pa.Table,
    columns: pa.Table,
    sums: list[str],
    best: int | None,
    decimals: int | None,
    keep_ties: bool = False,
    rankings: dict[str, str] | None = None,
    audience: int | None = None,
    favourites: bool = False,
) -> pa.Table:
    """Score a block of users against a stripe of items.

    Args:
        ratings: ``user_id, item_id``, the rating's factor for each of ``sums``, and ``rating``,
            which is null unless the item itself belongs to this stripe.
        columns: The packed matrix columns of the rated items, restricted to this stripe.
        sums: The names of the sums to compute.
        best: If set, return only this many unrated items per user, ranked by the first sum.
        decimals: If set, round ranking scores to this many decimal places before comparing.
        keep_ties: Also return every item tied with one of the top items.
        rankings: Sums to rank by independently, instead of the first sum. Each maps to another
            sum, which must be positive for an item to be ranked.
        audience: If set, return only this many top users per item among those who haven't rated it.
        favourites: Among a user's rated items that have a score, return only the highest-rated.

    Returns:
        ``user_id, item_id``, the sums and ``rating``, for items that are scored or rated.
    """
    items, cell_item_idx = factorize_sorted(pc.list_flatten(columns["item_a"]))
    users, user_idx = factorize_sorted(ratings["user_id"])
    rated_item_idx = _lookup_indices(ratings["item_id"], items)
    factors = [
        (pc.list_flatten(columns[n]).to_numpy(), ratings[n].to_numpy()) for n in sums
    ]
    # A rated item without a column gets index -1, which selects the empty sentinel column.
    column_lengths = np.append(
        pc.list_value_length(columns["item_a"]).to_numpy(), 0
    ).astype(np.int64)
    column_idx = _lookup_indices(ratings["item_id"], columns["item_b"].combine_chunks())
    cell_starts = (np.cumsum(column_lengths) - column_lengths)[column_idx]
    n_terms = column_lengths[column_idx]

    # A slot is a flattened (user, item) index, so slots sort by user and then by item.
    batch_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), *(np.empty(0) for _ in sums))
    ]
    for batch in _batch_by_user(user_idx, n_terms):
        counts, first_slot = n_terms[batch], user_idx[batch[0]] * len(items)
        row_offsets = user_idx[batch] * len(items) - first_slot
        cell_idx = concat_ranges(cell_starts[batch], counts)
        terms = [
            weight[cell_idx] * np.repeat(value[batch], counts)
            for weight, value in factors
        ]
        slots, totals = _sum_by_slot(
            np.repeat(row_offsets, counts) + cell_item_idx[cell_idx], terms
        )

        rated_pos = np.searchsorted(slots, row_offsets + rated_item_idx[batch]).clip(
            max=len(slots) - 1
        )
        has_score = (rated_item_idx[batch] >= 0) & (
            slots[rated_pos] == row_offsets + rated_item_idx[batch]
        )
        rating_idx = np.full(len(slots), -1)
        rating_idx[rated_pos[has_score]] = batch[has_score]

        keep_mask = slice(None)
        if best is not None:
            keep_mask, starts = rating_idx >= 0, np.searchsorted(
                slots, np.unique(row_offsets)
            )
            for scores in _compute_ranking_scores(dict(zip(sums, totals)), rankings):
                scores = scores.copy() if decimals is None else scores.round(decimals)
                scores[rated_pos[has_score]] = np.nan
                keep_mask[_top_n_indices(scores, starts, best, keep_ties)] = True
        batch_results.append(
            (
                slots[keep_mask] + first_slot,
                rating_idx[keep_mask],
                *(t[keep_mask] for t in totals),
            )
        )

    slots, rating_idx, *totals = map(np.concatenate, zip(*batch_results))
    if audience is not None:
        keep_mask, unrated_pos = rating_idx >= 0, np.flatnonzero(rating_idx < 0)
        keep_mask[unrated_pos] = _top_n_mask(
            slots[unrated_pos] % len(items), totals[0][unrated_pos], audience
        )
        slots, rating_idx, *totals = (
            values[keep_mask] for values in (slots, rating_idx, *totals)
        )
    is_unscored = ratings["rating"].is_valid().to_numpy().copy()
    is_unscored[rating_idx[rating_idx >= 0]] = False
    if favourites:
        keep_mask, scored_rating_idx = rating_idx < 0, rating_idx[rating_idx >= 0]
        rating_values = (
            ratings["rating"]
            .take(scored_rating_idx)
            .cast(pa.float64(), safe=False)
            .to_numpy()
        )
        max_ratings = np.full(len(users), -np.inf)
        np.fmax.at(max_ratings, user_idx[scored_rating_idx], rating_values)
        keep_mask[rating_idx >= 0] = ~(
            rating_values < max_ratings[user_idx[scored_rating_idx]]
        )
        slots, rating_idx, *totals = (
            values[keep_mask] for values in (slots, rating_idx, *totals)
        )
    scored = {
        "user_id": users.take(slots // len(items)),
        "item_id": items.take(slots % len(items)),
        **dict(zip(sums, totals)),
        "rating": ratings["rating"].take(pa.array(rating_idx, mask=rating_idx < 0)),
    }
    unscored = ratings.select(["user_id", "item_id", "rating"]).filter(is_unscored)
    return pa.concat_tables([pa.table(scored), unscored], promote_options="default")


def factorize_sorted(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = values.combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order)[encoded.indices.to_numpy()]


def _lookup_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])


def _batch_by_user(user_idx: np.ndarray, n_terms: np.ndarray) -> list[np.ndarray]:
    """Batch rating indices without splitting any user, skipping users that have no terms."""
    order = np.flatnonzero(np.bincount(user_idx, n_terms)[user_idx])
    order = order[np.argsort(user_idx[order], kind="stable")]
    user_starts = np.flatnonzero(np.diff(user_idx[order], prepend=-1))
    term_offsets = (np.cumsum(n_terms[order]) - n_terms[order])[user_starts]
    batch_starts = user_starts[
        np.flatnonzero(np.diff(term_offsets // BATCH_TERMS, prepend=-1))
    ]
    return np.split(order, batch_starts)[1:]


def _sort_with_indices(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the slots and return them with their original indices.

    Sorting keys with the index packed into their low bits is much faster than ``argsort``.
    """
    index_bits = len(slots).bit_length()
    if int(slots.max()).bit_length() + index_bits > 63:
        order = np.argsort(slots, kind="stable")
        return slots[order], order
    keys = np.sort(slots << index_bits | np.arange(len(slots)))
    return keys >> index_bits, keys & (2**index_bits - 1)


def _sum_by_slot(
    slots: np.ndarray, terms: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct slots and the per-slot sums of each array in ``terms``."""
    n_slots = slots.max() + 1
    if n_slots > DENSE_RATIO * len(slots):
        sorted_slots, order = _sort_with_indices(slots)
        is_first = np.append(True, sorted_slots[1:] != sorted_slots[:-1])
        group_ids = np.cumsum(is_first)
        return sorted_slots[is_first], [
            np.bincount(group_ids, values[order])[1:] for values in terms
        ]
    is_occupied = np.zeros(n_slots, bool)
    is_occupied[slots] = True
    occupied = np.flatnonzero(is_occupied)
    return occupied, [np.bincount(slots, values)[occupied] for values in terms]


def _compute_ranking_scores(
    totals: dict[str, np.ndarray], rankings: dict[str, str] | None
) -> list[np.ndarray]:
    """Return one score array per ranking, with NaN for the items it excludes."""
    if not rankings:
        return [next(iter(totals.values()))]
    return [
        np.where(totals[filter_col] > 0, totals[score_col], np.nan)
        for score_col, filter_col in rankings.items()
    ]


def _top_n_mask(groups: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the top ``n`` scores per group. Ties keep input order; NaN ranks last."""
    is_top_n = np.bincount(groups)[groups] <= n
    large_group_idx = np.flatnonzero(~is_top_n)
    order = large_group_idx[
        np.lexsort((-scores[large_group_idx], groups[large_group_idx]))
    ]
    is_top_n[order] = (
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < n
    )
    return is_top_n


def _top_n_indices(
    scores: np.ndarray, starts: np.ndarray, n: int, keep_ties: bool
) -> np.ndarray:
    """Return the indices of each segment's top ``n`` scores, setting those scores to NaN in place.

    Ties are broken by lowest index, or all selected with ``keep_ties``. NaN is never selected.
    """
    lengths = np.diff(starts, append=len(scores))
    selected = []
    for _ in range(n):
        max_idx = np.flatnonzero(
            scores == np.repeat(np.fmax.reduceat(scores, starts), lengths)
        )
        first_pos = np.searchsorted(max_idx, starts)
        selected.append(
            max_idx if keep_ties else max_idx[first_pos[first_pos < len(max_idx)]]
        )
        scores[selected[-1]] = np.nan
    return np.concatenate(selected)
