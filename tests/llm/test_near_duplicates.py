"""Near-duplicate, passage and line operators against brute-force versions."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dimflow.llm import components, line_dedup, minhash, queries, simhash, substring_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component string, first string"


def made_up_docs(seed: int, count: int = 80) -> list[tuple[int, str | None]]:
    """Texts made up for these tests: shared passages, copies, edits and odd ones."""
    rng = random.Random(seed)
    words = ["the", "of", "añb", "Xy", "q!", "tion", "ému", "ba", "end.", "zz"] + [f"w{i}" for i in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(20, 45))) for _ in range(4)]
    texts: list[str | None] = [None, "", " \t\n", "a", "a a " * 40, "\x0b".join(["b"] * 25), "word " * 19, "one\x1cword"]
    while len(texts) < count:
        kind = rng.random()
        if kind < 0.25:
            texts.append(rng.choice(texts))
        elif kind < 0.5 and (old := rng.choice(texts)):
            parts = old.split(" ")
            parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
        else:
            around = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(2)]
            texts.append(rng.choice(["\n", " ", "  "]).join([around[0], rng.choice(passages), around[1]]))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def table(spark, rows, partitions=3):
    full = [(i, t, None, "s", None, "clash", None) for i, t in rows]
    return spark.createDataFrame(full, DOCS).repartition(partitions)


def stored(df, tmp_path):
    df.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeated_passages_match_brute_force(spark, tmp_path, seed):
    rows = made_up_docs(seed)
    expected, seen = {}, set()
    for doc_id, text in rows:
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        covered = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        expected[doc_id] = (len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest())
    found = queries.repeated_passages_removed(spark, stored(table(spark, rows), tmp_path)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == expected


def test_cleaned_text_keeps_other_columns_and_rows(spark):
    passage = " ".join(f"p{i}" for i in range(22))
    rows = [(1, f"start {passage}\nend"), (2, f"one\ttwo {passage}\n last "), (3, passage), (4, None), (4, "x")]
    found = substring_dedup.without_repeats(table(spark, rows)).orderBy("doc_id", "text").collect()
    assert [r["text"] for r in found] == [rows[0][1], "one\ttwo\n last", "", None, "x"]
    assert found[0]["component"] == "clash"
    assert substring_dedup.without_repeats(table(spark, [])).count() == 0


@pytest.mark.parametrize("partitions", [1, 4])
def test_repeated_rows_and_texts_sharing_an_id(spark, partitions):
    """A repeated row is no copy of itself, and what one text of an id repeats is cut from that text only."""
    first, second, third = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, first), (1, first), (2, f"{second} {first}"), (2, f"{second} {first}"), (2, "short"), (3, third), (3, f"x {first} {third}")]
    found = substring_dedup.without_repeats(table(spark, rows * 2, partitions)).collect()
    left = sorted((r["doc_id"], r["text"]) for r in found)
    assert left[:10] == [(1, first)] * 4 + [(2, second)] * 4 + [(2, "short")] * 2
    assert left[10:] in (sorted([(3, third), (3, "x")] * 2), sorted([(3, ""), (3, f"x {third}")] * 2))
    lines = [(i, t.replace(f"{first}", f"\n{first}\n").replace(" \n", "\n").replace("\n ", "\n")) for i, t in rows]
    found = line_dedup.without_repeated_lines(table(spark, lines * 2, partitions)).collect()
    left = sorted((r["doc_id"], r["text"]) for r in found)
    assert left[:10] == [(1, f"\n{first}\n")] * 4 + [(2, f"{second}\n")] * 4 + [(2, "short")] * 2
    assert left[10:] == sorted([(3, third), (3, "x")] * 2)


@pytest.mark.parametrize("seed", [4, 5])
def test_fingerprint_groups_match_brute_force(spark, tmp_path, seed):
    rows = made_up_docs(seed)
    prints = {}
    for doc_id, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = queries.near_duplicate_groups(spark, stored(table(spark, rows), tmp_path)).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == group


@pytest.mark.parametrize("largest", [16384, 300])
def test_crowded_buckets_link_as_others_do(spark, monkeypatch, largest):
    """A dense cluster of fingerprints, compared in tiles or linked by flipped bits."""
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
    rng = np.random.default_rng(0)
    near = [int(sum(1 << int(b) for b in rng.choice(20, 4, replace=False))) for _ in range(900)]
    far = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 200)]
    prints = [(i, p) for i, p in enumerate(dict.fromkeys(near + far))] + [(None, 5)]
    found = simhash.near_duplicates(spark.createDataFrame(prints, "doc_id long, fingerprint long")).collect()
    parent = list(range(len(prints) - 1))
    values = np.array([p for _, p in prints[:-1]], np.int64).view(np.uint64)
    for _ in range(20):
        parent = [int(np.array(parent)[np.bitwise_count(values ^ v) <= 2].min()) for v in values]
    assert [r["component_id"] for r in sorted(found[:], key=lambda r: (r["doc_id"] is None, r["doc_id"]))] == [*parent, None]


@pytest.mark.parametrize("radius", [1, 2, 3, 5])
def test_bit_planes_give_distances(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 2**64, 150, dtype=np.uint64)
    prints[50:] = prints[rng.integers(0, 50, 100)] ^ (np.uint64(1) << rng.integers(0, 64, 100, dtype=np.uint64))
    near = simhash.within(prints, simhash.planes(prints), radius)
    bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :150]
    assert (bits == (np.bitwise_count(prints[:, None] ^ prints) <= radius)).all()


@pytest.mark.parametrize("one_task", [1 << 20, 0, 30])
def test_components_of_paths_stars_and_loops(spark, monkeypatch, one_task):
    monkeypatch.setattr(components, "LINKS_A_TASK", one_task)
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*path, *star, (5, 5), (None, 3), (300, 260 - 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 260)}, 300: 7}
    assert components.connected_components(edges.limit(0)).count() == 0


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2, 4])
def test_banded_edit_distance(limit):
    rng = random.Random(limit)
    pairs = [("", ""), ("", "a"), ("ab", ""), ("é" * 70, "é" * 69)]
    for _ in range(600):
        a = "".join(rng.choices("abé", k=rng.randint(0, 30)))
        b = list(a)
        for _ in range(rng.randint(0, limit + 2)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "c"])
        pairs.append((a, "".join(b)))
    found = line_dedup.edit_distances([a for a, _ in pairs], [b for _, b in pairs], limit)
    assert found.tolist() == [min(edit_distance(a, b), limit + 1) for a, b in pairs]
    left, right = (line_dedup.pair_parities(side).view(np.uint64) for side in zip(*pairs, strict=True))
    assert all(n <= 4 * edit_distance(a, b) for n, (a, b) in zip(np.bitwise_count(left ^ right), pairs, strict=True))


@pytest.mark.parametrize("seed", [3, 4])
def test_near_equal_lines_match_brute_force(spark, seed):
    rng = random.Random(seed)
    lines = ["".join(rng.choices("abcd é", k=rng.randint(38, 60))) for _ in range(25)] + ["", "}", "short line here", "a" * 45, "a" * 46]
    for _ in range(60):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "x"])
        lines.append("".join(line))
    docs = [(i, "\n".join(rng.choices(lines, k=5))) for i in range(60)] + [(70, None), (71, ""), (None, lines[0])]
    places: dict[str, list] = {}
    for i, text in docs[:-1]:
        for n, line in enumerate((text or "").split("\n")):
            if len(line) >= line_dedup.SHORTEST:
                places.setdefault(line, []).append((i, n))
    first = {line: own[0] for line, own in places.items()}
    long = [x for x in places if len(x) >= line_dedup.FUZZY]
    links = [(x, y) for x in long for y in long if edit_distance(x, y) <= 2]
    for _ in long:
        for x, y in links:
            first[x] = min(first[x], first[y])
    found = line_dedup.distinct_lines(table(spark, docs)).collect()
    expected = {own[0]: (len(own), first[line]) for line, own in places.items()}
    assert {tuple(r["place"]): (r["copies"], tuple(r["first"])) for r in found} == expected
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(table(spark, docs)).collect()}
    for i, text in docs[:-1]:
        left = [x for n, x in enumerate((text or "").split("\n")) if len(x) < line_dedup.SHORTEST or first[x] == (i, n)]
        assert cleaned[i] == (None if text is None else "\n".join(left))
    assert cleaned[None] == lines[0]


def test_short_lines_are_reported_and_compared(spark, tmp_path):
    rng = random.Random(6)
    lines = ["}", "}", "", "-", "heading", "headinx", "exactly 12 c", "exactly 12 x", "exactly 12"]
    for _ in range(60):
        line = rng.choice(lines[6:]) if rng.random() < 0.6 else "".join(rng.choices("abc d", k=rng.randint(9, 42)))
        at = rng.randint(0, len(line))
        lines.append(line[:at] + rng.choice("xy ") + line[at + rng.randint(0, 1) :])
    docs = [(i, "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)]
    places: dict[str, list] = {}
    for i, line in enumerate(lines):
        if line:
            places.setdefault(line, []).append((i - i % 3, i % 3))
    first = {line: own[0] for line, own in places.items()}
    links = [(x, y) for x in places for y in places if min(len(x), len(y)) >= 12 and edit_distance(x, y) <= 2]
    for _ in places:
        for x, y in links:
            first[x] = min(first[x], first[y])
    found = queries.near_equal_lines(spark, stored(table(spark, docs), tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == sorted((*own[0], len(own), *first[line]) for line, own in places.items())


def test_crowded_segments_keep_every_link(spark):
    """Two families share a segment with each other and with lines near to one member only."""
    rng = random.Random(1)
    shared = "a segment in all of them "
    bases = [shared + "".join(rng.choices("abcdefgh", k=50)) for _ in range(2)]
    lines = {base[:at] + x + base[at + 1 :] for base in bases for at in range(30, 75, 4) for x in "xyz"}
    lines |= {line[:-2] + "??" for line in sorted(lines)[::9]} | {shared + "".join(rng.choices("abcdefgh", k=50)) for _ in range(9)}
    lines = sorted(lines)
    group = {x: x for x in lines}
    links = [(x, y) for x in lines for y in lines if edit_distance(x, y) <= 2]
    for _ in range(9):
        for x, y in links:
            group[x] = min(group[x], group[y])
    found = line_dedup.distinct_lines(table(spark, list(enumerate(lines)))).collect()
    assert {lines[r["place"]["doc_id"]]: lines[r["first"]["doc_id"]] for r in found} == group


def test_fingerprints_of_edited_copies(spark, tmp_path):
    rows = made_up_docs(8, 60)
    found = {r["doc_id"]: r for r in queries.edited_fingerprints(spark, stored(table(spark, rows), tmp_path)).collect()}
    order = sorted(rows, reverse=True)
    by_text = {}
    for (doc_id, text), (next_id, following) in zip(order, order[1:] + order[:1], strict=True):
        text, row = text or "", found[doc_id]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + (following or "")[:cut]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row["fingerprint"]) == row["fingerprint"]

        def shingles(t):
            words = t.encode().split()
            return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

        for other, near in ((edited, row["near_edited"]), (following or "", row["near_next"])):
            a, b = shingles(text), shingles(other)
            assert abs(len(a & b) / len(a | b) - near) < 0.2
        assert (row["fingerprint"] == found[next_id]["fingerprint"]) == (row["near_next"] == 1)
    assert len(found) == len(rows)


def test_long_unrelated_texts_are_not_alike():
    rng = np.random.default_rng(0)
    texts = [b" ".join(b"%d" % n for n in rng.integers(0, 10**9, 100_000)) for _ in range(2)]
    texts.append(texts[0][: len(texts[0]) * 2 // 3] + texts[1][: len(texts[1]) // 3])
    own, other, edited = minhash.signatures(texts)
    assert (own == other).mean() < 0.05
    assert abs((own == edited).mean() - 0.5) < 0.15


def test_near_copies_verifies_similarity(spark):
    base = [f"w{i}" for i in range(100)]
    close, far = [*base[:98], "x", "y"], [*base[:60], *(f"v{i}" for i in range(40))]
    rows = [(1, " ".join(base)), (2, " ".join(close)), (3, " ".join(far)), (4, " ".join(base)), (5, None), (None, "a")]
    found = minhash.near_copies(table(spark, rows)).collect()
    assert [(r["a"], r["b"]) for r in found] == [(1, 2)] and found[0]["similarity"] == pytest.approx(94 / 98)


def test_signature_column_keeps_rows(spark):
    docs = table(spark, [(1, None), (2, ""), (3, "a b")])
    assert minhash.with_signature(docs).groupBy(F.length("signature")).count().first()["count"] == 3
