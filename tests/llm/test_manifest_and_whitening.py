"""Merkle proofs, whitening and best-fit packing against brute force.  All rows are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimflow.llm import best_fit, merkle, queries, whitening

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(digests: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's path, level by level."""
    paths = [[] for _ in digests]
    below = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        parents, owned = [], []
        for a in range(0, len(digests), arity):
            run = digests[a : a + arity]
            for k in range(len(run)):
                for leaf in below[a + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(sha(*run))
            owned.append([leaf for group in below[a : a + arity] for leaf in group])
        digests, below = parents, owned
    return digests[0], paths


def documents() -> list[tuple]:
    """One group with most rows, others of one to four, and one without a name."""
    rng = random.Random(3)
    sources = ["hot"] * 90 + ["a", "é", "b", "b", "c", "c", "c", "d", "d", "d", "d", None, None]
    rows = [(i * 7 % 997, rng.choice([None, "", "x\ny", "two\n\nlines é", "word"]), rng.choice(["en", None]), s, i) for i, s in enumerate(sources)]
    return rows


def test_manifest_equals_brute_force(spark, tmp_path):
    rows = documents()
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    groups: dict = {}
    for row in sorted(rows):
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))

    def leaf(row, text):
        return sha(*[field(v) for v in (row[0], row[3], row[2], row[4], text)])

    trees = {s: tree([leaf(r, r[1]) for r in groups[s]], 3) for s in order}
    root, tops = tree([trees[s][0] for s in order], 3)
    expected = {}
    for s, top in zip(order, tops, strict=True):
        for row, own in zip(groups[s], trees[s][1], strict=True):
            path = own + top
            altered = zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[1]
            folded = leaf(row, row[1].replace("\n", "") if altered else row[1])
            for before, after in path:
                folded = sha(before, folded, after)
            proof = sha(*[before + after for before, after in path])
            expected[row[0]] = (leaf(row, row[1]), trees[s][0], root, proof, folded, folded == root)
    found = {r[0]: tuple(r[1:]) for r in queries.dataset_manifest(spark, str(tmp_path)).collect()}
    assert found == expected
    assert {r[-1] for r in found.values()} == {True, False}


@pytest.mark.parametrize(("arity", "count"), [(2, 9), (4, 18), (3, 1), (3, 0)])
def test_proofs_of_other_trees(spark, arity, count):
    """Rows repeat in pairs, and a column has a name that the result uses."""
    rows = [(k // 2, sha(str(k // 2)), "mine") for k in range(count)]
    frame = spark.createDataFrame(rows, "id long, leaf string, root string").withColumn("one", F.lit("g"))
    found = merkle.with_proofs(frame, "one", "id", "leaf", arity)
    rows_found = found.select("id", "root", merkle.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted(r["id"] for r in rows_found) == [r[0] for r in rows]
    if count:
        root, _ = tree([r[1] for r in rows], arity)
        assert {(r["root"], r["folded"]) for r in rows_found} == {(root, root)}


def test_small_and_large_levels_agree(spark, monkeypatch):
    frame = spark.range(40).select((F.col("id") % 3).alias("g"), "id", merkle.digest(F.col("id").cast("string")).alias("leaf"))
    near = merkle.with_proofs(frame, "g", "id", "leaf").select("id", "root", "path").collect()
    monkeypatch.setattr(merkle, "SMALL_LEVEL", 0)
    far = merkle.with_proofs(frame, "g", "id", "leaf").select("id", "root", "path").collect()
    assert sorted(near) == sorted(far)


def test_whitened_vectors_equal_an_eigendecomposition(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, (300, 12)) * np.linspace(1, 3, 12)
    vectors = [*x.tolist(), *x[:40].tolist(), None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_vectors(spark, str(tmp_path)).toPandas()
    whole = np.floor(256 * np.array(vectors[:340], np.float32).astype(float)).astype(np.int64)
    distinct = np.unique(whole, axis=0)
    count, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / count
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = (whole - sums / count) @ directions / np.sqrt(values)
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(340)) and table.columns.tolist() == [1, 2, 3, 4]
    signs = np.sign((table.to_numpy() * expected).sum(0))
    assert np.abs(table.to_numpy() * signs - expected).max() < 1e-9
    deviation = ((count * whole - sums) ** 2).sum(1)
    assert found.groupby("vec_id")["deviation"].agg(["min", "max"]).to_numpy().tolist() == [[d, d] for d in deviation]
    assert set(found["n"]) == {count}
    assert found["identity_error"].max() < 1e-9
    share = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(share, values / np.trace(centred.T @ centred / count), rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [[3, 4]], [[1, 2, 5], [3, 4, 5], [5, 6, 5]]])
def test_whitening_without_enough_variance(spark, rows):
    """No rows, one row, and rows on a line: directions without variance are left out."""
    frame = spark.createDataFrame([(r,) for r in rows], "vector array<long>")
    fitted = whitening.fit_whitening(frame, 4)
    if not rows:
        assert fitted is None
        return
    assert len(fitted.variances) == (len(rows) > 1)
    placed = whitening.with_whitened(frame, fitted).collect()
    assert [len(r["whitened"]) for r in placed] == [len(fitted.variances)] * len(rows)


def test_singular_values_and_directions():
    rng = np.random.default_rng(2)
    equal = np.diag([2.0, 2.0, 2.0, 1.0])
    graded = rng.normal(0, 1, (30, 30)) * 10.0 ** -np.arange(30)
    for square in [equal, rng.normal(0, 1, (25, 25)), graded, np.ones((4, 4)), np.zeros((3, 3)), np.ones((1, 1))]:
        diagonal, above, right = whitening.bidiagonal(square)
        values = whitening.squared_singular_values(diagonal, above)
        assert np.allclose(np.sqrt(values), np.linalg.svd(square, compute_uv=False), rtol=1e-12, atol=1e-14 * np.abs(square).max())
        known = []
        for value in values[: 3 if values[-1] > 0 else 1]:
            known.append(whitening.twisted_direction(diagonal, above, value, known))
            v = right @ known[-1]
            assert np.abs(square.T @ (square @ v) - value * v).max() <= 1e-12 * max(values[0], 1e-300)
        assert np.allclose(np.array(known) @ np.array(known).T, np.eye(len(known)), atol=1e-12)


def test_deviation_beyond_64_bits():
    fitted = whitening.Whitening(1 << 31, np.array([5, -5]), np.zeros((2, 0)), np.zeros(0), np.zeros(0))
    x = np.array([[1, 0], [4, 4]])
    assert fitted.deviation(x) == [((1 << 31) - 5) ** 2 + 25, None]


def test_pieces_hold_every_token_once(spark, tmp_path):
    rng = random.Random(5)
    words = ["it's", "a", "  two", "end\n", "naïve", "42", "中文", "x\x1cy", "\x85", "<|endoftext|>"]
    texts = [None, "", " ", "long " * 9000, "\n" * 50, *[" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(60)]]
    rows = [(i % 60, t, None, None, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    definition = queries.tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    expected = sorted((i, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, *_ in rows)
    found = best_fit.pack_whole(spark.read.parquet(str(tmp_path / "documents.parquet")), definition, 0, 2048).toPandas()
    for sequence in found.sort_values("offset").groupby("sequence_id"):
        ends = sequence[1]["length"].cumsum().tolist()
        assert sequence[1]["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 2048
    pieces: dict = {}
    for r in found.itertuples():
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for name, own in pieces.items():
        wanted = [ids for i, ids in expected if i == name]
        if len(wanted) == 1:
            assert sum((ids for *_, ids in sorted(own)), []) == wanted[0]
            assert len(own) == -(-len(wanted[0]) // 2048)
    assert found["length"].sum() == sum(len(ids) for _, ids in expected)
    fewest = -(-found["length"].sum() // 2048)
    assert found["sequence_id"].nunique() <= fewest + 8  # one more a task at most
    assert queries.best_fit_sequences(spark, str(tmp_path)).count() == len(found)
    assert best_fit.pack_whole(spark.createDataFrame([], DOCUMENTS), definition, 0, 2048).count() == 0


def test_best_fit_takes_the_fullest_that_fits():
    """A plain list of open sequences must give the same places."""
    rng = random.Random(7)
    sequences = best_fit.OpenSequences(100, limit=5)
    open_rooms: dict[int, int] = {}
    for _ in range(3000):
        length = rng.randint(1, 100)
        sequence, offset = sequences.place(length)
        fitting = [room for room in open_rooms.values() if room >= length]
        assert 100 - offset == (min(fitting) if fitting else 100)
        assert open_rooms.get(sequence, 100) == 100 - offset
        open_rooms.pop(sequence, None)
        if 100 - offset - length:
            if len(open_rooms) == 5:
                fullest = min(open_rooms.values())
                closed = [s for s, room in open_rooms.items() if room == fullest]
                still = {s for stack in sequences.with_room for s in stack}
                open_rooms.pop(next(s for s in closed if s not in still))
            open_rooms[sequence] = 100 - offset - length
    assert sorted(open_rooms) == sorted(s for stack in sequences.with_room for s in stack)
