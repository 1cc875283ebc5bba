"""Operators over whole corpora, against plain versions on small tables."""

import bisect
import itertools
import zlib

import numpy as np
import pytest

from voltframe.llm import chat
from voltframe.llm.mixing import mix_sources, mixed_documents, stored_sizes, words_taken
from voltframe.llm.packing import fullest, packed_documents, plan_bins
from voltframe.llm.simhash import covering_masks, near_duplicates, near_links, one_of_each_group, simhash, spanning_links
from voltframe.llm.tokenizers import tokenizer_text

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_targets(sizes, weights, most):
    """Shares by weight; what is above a source's cap goes to the others until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, rest = {}, sum(sizes.values())
    while True:
        left = [s for s in names if s not in full]
        shares = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        above = [s for s in left if shares[s] > most * sizes[s]]
        if not above:
            return full | shares
        for s in above:
            full[s] = most * sizes[s]
            rest -= full[s]


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(rng.integers(0, 90)), "en", s, 0)
            for i, s in enumerate(["b"] * 150 + ["a"] * 12 + [None] * 40 + ["c"] * 3 + ["d"])]
    rows += [(500, None, "en", "zero", 0), (501, "one", None, "é", 0), (501, "one", None, "é", 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    result = words_taken(docs, [1, 2, 3], block_words=64).toPandas()
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = plain_targets(sizes, [1, 2, 3], 3)
    source = {r[0]: r[3] for r in rows}
    assert len(result) == len(rows)
    for name, size in sizes.items():
        mine = result[[source[i] == name for i in result["doc_id"]]]
        assert mine["target"].iloc[0] == pytest.approx(targets[name])
        assert mine["source_size"].iloc[0] == size
        assert abs(mine["taken"].sum() - targets[name]) <= 1
    assert (result["taken"] <= 3 * result["size"]).all()
    again = words_taken(docs.repartition(7), [1, 2, 3], block_words=64).toPandas()
    key = ["doc_id", "taken"]
    assert result[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()


def test_every_stretch_of_the_mix_is_near_the_target_shares(spark):
    rows = [(i, "w " * 100, "en", "ab"[i % 2], 0) for i in range(400)]
    sizes = stored_sizes(spark.createDataFrame(rows, DOCUMENTS), ["doc_id"])
    _, slices = mix_sources(sizes, [1, 3], block_words=50)
    rows = slices.join(sizes, "row").select("position", "source", "n_words").toPandas()
    stretch = rows["position"] // 100
    for _, part in rows[rows["position"] < 700].groupby(stretch):
        assert abs(part[part["source"] == "a"]["n_words"].sum() / part["n_words"].sum() - 0.25) < 0.03


def test_mixed_documents_repeat_and_cut_texts(spark):
    rows = [(i, f"{i} b  c\nd ", "en", "a", 9) for i in range(20)] + [(99, "x " * 600, "en", "b", 9)]
    mixed = mixed_documents(spark.createDataFrame(rows, DOCUMENTS), [3, 1]).toPandas()
    a = mixed[mixed["doc_id"] < 99]
    assert a["text"].str.split().str.len().sum() == 240  # three times its size
    assert set(a["doc_id"].value_counts()) == {3} and list(mixed.columns) == ["doc_id", "text", "lang", "source", "n_chars"]
    assert mixed[mixed["doc_id"] == 99]["text"].iloc[0].split() == ["x"] * 440
    assert mixed_documents(spark.createDataFrame([], DOCUMENTS), [1]).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_fullest_against_all_combinations(seed):
    rng = np.random.default_rng(seed)
    available = sorted({int(n): int(rng.integers(1, 4)) for n in rng.integers(1, 30, 5)}.items(), reverse=True)
    room = int(rng.integers(0, 60))
    sums = [sum(n * k for (n, _), k in zip(available, picks))
            for picks in itertools.product(*(range(c + 1) for _, c in available))]
    chosen = fullest(available, room)
    assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
    assert all(k <= dict(available)[n] for n, k in chosen.items())


def best_fit_bins(counts, capacity):
    """Bins that best-fit decreasing opens, item by item."""
    rooms, bins = [], 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect.bisect_left(rooms, length)
            bins += at == len(rooms)
            bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return bins


def test_bins_hold_every_item_once():
    counts = {int(n): int(c) for n, c in zip(range(1, 101), np.random.default_rng(1).integers(0, 500, 100))}
    entries = plan_bins(counts, 100)
    placed = {}
    for length, first, ranks, each, _, _ in entries:
        assert first == placed.get(length, 0) and ranks % each == 0
        placed[length] = first + ranks
    assert placed == {n: c for n, c in counts.items() if c}
    bins = max(bin_ + ranks // each for _, _, ranks, each, bin_, _ in entries)
    assert bins <= best_fit_bins(counts, 100)


def test_packed_documents(spark):
    from tokenizers import Tokenizer

    text = tokenizer_text("byte_bpe_50k.json")
    library = Tokenizer.from_str(text)
    texts = [None, "", "one two three", "one two three", "a b c d e f g " * 40, "é" * 100, " x"] + ["hello there"] * 40
    docs = spark.createDataFrame([(i if i != 6 else None, t, None, "s", 0) for i, t in enumerate(texts)], DOCUMENTS)
    packed = packed_documents(docs, text, 0, 32).toPandas()
    expected = set()
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids + [0]
        first = len(ids) % 32 or 32
        cuts = [0, *range(first, len(ids) + 1, 32)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected.add((i if i != 6 else -1, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    packed["doc_id"] = packed["doc_id"].fillna(-1)
    got = packed[["doc_id", "piece", "start", "length", "ids_crc32"]]
    assert {tuple(map(int, r)) for r in got.values} == expected and len(got) == len(expected)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 32
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 32) + 1
    assert packed_documents(docs.limit(0), text, 0, 32).count() == 0


def test_some_mask_spares_any_few_bits():
    masks = covering_masks(3, list(range(20)))
    for bits in itertools.combinations(range(20), 3):
        assert any(not any(mask >> b & 1 for b in bits) for mask in masks)


def plain_components(values, radius):
    group = list(range(len(values)))
    for i, j in itertools.combinations(range(len(values)), 2):
        if ((values[i] ^ values[j]) & (1 << 64) - 1).bit_count() <= radius:
            a, b = group[i], group[j]
            group = [a if g == b else g for g in group]
    return {frozenset(i for i, g in enumerate(group) if g == x) for x in group}


def near_values(seed, n=120):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-2**63, 2**63 - 1, 12)
    values = {int(c) for c in centres}
    while len(values) < n:
        value = int(rng.choice(list(values)))
        for bit in rng.integers(0, 64, rng.integers(1, 8)):
            value ^= -(1 << 63) if bit == 63 else 1 << int(bit)
        values.add(value)
    return sorted(values)


def test_links_in_a_bucket_span_its_components():
    values = near_values(3)
    links = spanning_links(np.array(values), 4)
    assert len(links) == len(values) - len(plain_components(values, 4))


@pytest.mark.parametrize("largest", [10_000, 2])
def test_near_links_lose_no_component(spark, largest):
    from voltframe.llm.components import connected_components

    values = near_values(4)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(near_links(table, 4, largest)).collect()}
    found = {}
    for i, v in enumerate(values):
        found.setdefault(roots.get(v, v), set()).add(i)
    assert set(map(frozenset, found.values())) == plain_components(values, 4)


def test_near_duplicates_and_one_of_each(spark):
    base = " ".join(f"word{i * i % 97} and{i % 13}" for i in range(300))
    texts = [base, base.upper(), base + " more", None, "", "only two", "zz " + base[:900], "only two"]
    ids = [9, 8, 7, 6, 5, 4, 3, None]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in zip(ids, texts)], DOCUMENTS)
    got = {r["doc_id"]: r for r in near_duplicates(docs, "doc_id", 4, 4).collect()}
    marks = [simhash(t or "", 4) for t in texts]
    for group in plain_components(marks, 4):
        least = min(ids[i] for i in group if ids[i] is not None)
        assert {got[ids[i]]["component_id"] for i in group} == {least}
    assert got[6]["fingerprint"] == "0" * 16 and got[9]["fingerprint"] == f"{marks[0] % 2**64:016x}"
    kept = [r["doc_id"] for r in one_of_each_group(docs.union(docs), 4, 4).collect()]
    assert sorted(kept) == sorted(min(ids[i] for i in g if ids[i] is not None) for g in plain_components(marks, 4))


def test_different_texts_with_one_id_are_both_kept(spark):
    texts = [" ".join(f"{word}{i * i % 97}" for i in range(200)) for word in ("left", "right")]
    docs = spark.createDataFrame([(1, t, "en", "s", 1) for t in texts], DOCUMENTS)
    assert sorted(r["text"] for r in one_of_each_group(docs, 4, 4).collect()) == texts


def cost(turns, roles):
    """What a repaired sequence costs, by the rules' prices."""
    total = 0
    for (role, action, inserted), wanted in zip(turns, roles):
        total += 0 if role == wanted else chat.GUESS if wanted is None else chat.RELABEL
        total += chat.MERGE * (action == "merge") + chat.INSERT * (inserted is not None)
    return total


def is_legal(turns):
    said = [r for role, action, inserted in turns for r in ([] if inserted is None else [inserted])
            + ([] if action == "merge" else [role])]
    return all(b in chat.FOLLOWERS[a] for a, b in zip([chat.START, *said], said))


@pytest.mark.parametrize("roles", list(itertools.product([None, 0, 1, 2], repeat=3)))
def test_repair_is_legal_and_cheapest(roles):
    turns = chat.repair(list(roles))
    options = [(r, a, i) for r in range(3) for a in ("keep", "merge") for i in (None, 0, 1, 2) if a == "keep" or i is None]
    plain = min(cost(c, roles) for c in itertools.product(options, repeat=3)
                if is_legal(c) and all(a == "keep" or (k and c[k - 1][0] == r) for k, (r, a, _) in enumerate(c)))
    assert is_legal(turns) and cost(turns, roles) == plain


def test_long_conversations_are_repaired_across_tasks(spark):
    # Made-up turns; one conversation is longer than any task's range.
    rng = np.random.default_rng(2)
    names = ["user", "assistant", "User ", "tool", None, "system"]
    rows = [(1, i, names[rng.integers(6)], f"t{i} <|im_end|>") for i in range(600)]
    rows += [(2, 0, "assistant", None), (2, 1, "assistant", ""), (None, None, "user", "x"), (3, 5, "user", "y")]
    turns = spark.createDataFrame(rows + rows[:50], "conv_id long, turn long, role string, text string")
    got = chat.formatted_conversations(turns).toPandas().sort_values("place")
    assert len(got) == len(rows)
    long = got[got["conv_id"] == 1]
    assert long["turn"].tolist() == list(range(600))
    wanted = [chat.role_number(r[2]) for r in rows[:600]]
    numbers = [(chat.ROLES.index(r), a, chat.ROLES.index(i) if isinstance(i, str) else None)
               for r, a, i in zip(long["role"], long["action"], long["inserted"])]
    assert is_legal(numbers) and cost(numbers, wanted) == cost(chat.repair(wanted), wanted)
    text = "".join(got[got["conv_id"] == 2]["rendered"])
    assert text == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n\n<|im_end|>\n"
    whole = "".join(long["rendered"])
    assert whole.count(chat.OPEN) == whole.count(chat.CLOSE) and whole.endswith(chat.CLOSE)
    assert chat.formatted_conversations(turns.limit(0)).count() == 0
