"""Near-duplicate vectors against all pairs; token files against the tokenizer itself."""

import os
import random

import numpy as np
import pytest

from tallyho.llm import token_files, vector_duplicates


@pytest.mark.parametrize("block_bytes", [16 << 20, 2000])
def test_vectors(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(vector_duplicates, "CELL_VECTORS", 40)
    monkeypatch.setattr(vector_duplicates, "BLOCK_BYTES", block_bytes)
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + pick.normal(size=8) * 0.12 * (i % 5)).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, centres[0].tolist(), 0) for i in range(60)]
    rows += [(500, None, 0), (501, [0.0] * 8, 0), (502, [float("nan")] * 8, 0), (503, centres[0].tolist(), None), (504, [1.0, None], 1), (505, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicates(frame).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 500]
    links, group = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for i, v, k in usable:
        for j, w, m in usable:
            if i != j and k == m and v @ w >= 0.98:
                links[i] += 1
                a, b = sorted((group[i], group[j]))
                group = {x: a if g == b else g for x, g in group.items()} if a != b else group
    assert got == {i: (links[i], group[i]) for i in links}
    assert sum(links.values()) > 3000


def test_no_task_holds_a_dense_group(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL_VECTORS", 20)
    monkeypatch.setattr(vector_duplicates, "BLOCK_BYTES", 200 * 8 * 8)
    sizes, search = spark.sparkContext.accumulator(0), vector_duplicates._search

    def watched(least_cosine):
        run = search(least_cosine)

        def count(table):
            sizes.add(int(table.num_rows > 1000))
            return run(table)

        return count

    monkeypatch.setattr(vector_duplicates, "_search", watched)
    vectors = np.random.default_rng(8).normal(size=(2000, 8)) * 0.06 + np.eye(8)[0]
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vector_duplicates.near_duplicates(frame).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [got[i] for i in range(2000)] == ((units @ units.T >= 0.98).sum(axis=1) - 1).tolist()
    assert sizes.value == 0


@pytest.mark.parametrize("width", [3, 64])
def test_vectors_without_partner_are_left_out_first(spark, monkeypatch, width):
    """Random directions, some with close partners, one large crowd: all links, few vectors compared."""
    monkeypatch.setattr(vector_duplicates, "MANY_VECTORS", 1000)
    monkeypatch.setattr(vector_duplicates, "TASK_VECTORS", 1500)
    pick, compared = np.random.default_rng(11), []
    vectors = pick.normal(size=(9000, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[4000:4600] = vectors[:600] + pick.normal(size=(600, width)) * 0.2 / width**0.5
    vectors[5000:5400] = vectors[0] + pick.normal(size=(400, width)) * 0.14 / width**0.5
    vectors[6000:6010] = vectors[1]
    choose = vector_duplicates._with_possible_partners
    monkeypatch.setattr(vector_duplicates, "_with_possible_partners", lambda *a: compared.append(choose(*a)) or compared[0])
    frame = spark.createDataFrame([(i, v.tolist(), int(i % 9 == 8)) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicates(frame).collect()}
    units, label = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.arange(9000) % 9 == 8
    close = (units @ units.T >= 0.98) & (label[:, None] == label)
    group = np.arange(9000)
    while True:
        least = np.array([group[row].min() for row in close])
        if (least == group).all():
            break
        group = least
    assert got == {i: (int(n) - 1, int(g)) for i, (n, g) in enumerate(zip(close.sum(axis=1), group))}
    assert width < 64 or compared[0].count() < 2500


@pytest.mark.parametrize("width", [1, 7, 8, 16, 17, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype("<u4")
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for low, high in ((0, 1001), (0, 0), (13, 14), (500, 1001)):
        assert token_files.unpack_ids(packed, width, low, high).tolist() == ids[low:high].tolist()


@pytest.mark.parametrize("remembered", [30, 2_000_000])
def test_pieces_give_the_tokenizers_ids(monkeypatch, remembered):
    """Random texts of all kinds of white space, letters and marks, some of them cut in small chunks."""
    import pyarrow as pa

    monkeypatch.setattr(token_files, "REMEMBERED_PIECES", remembered)
    monkeypatch.setattr(token_files, "CHUNK_BYTES", 300)
    encoder, pick = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(9)
    parts = ["a", "Word", "é", "à", "don't", " ", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x85", "\u2003", "\u3000", "\u1680", "…", "“", "、", ".", ",", "'s", "_", "12", "²", "\x1c", "中", "😀", "<|endoftext|>"]
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(6000))]
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == want


def test_token_files(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    pick = random.Random(2)
    parts = ["a", "Word", "é", " ", "  ", "\n", " \n", ".", "'s", "_", "1", "²", " ", "\x1c", "中", "<|endoftext|>"]
    assert plain.encode("a<|endoftext|>", add_special_tokens=False).ids[1:] == [plain.token_to_id("<|endoftext|>")]
    texts = [None, "", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(500))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2, block_ids=100)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
