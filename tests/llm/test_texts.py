"""Text operators on small made-up rows, against brute force."""

import base64
import gzip
import random
import re
import zlib

import pytest

from tallyho.llm import decontamination, language_id, mixing, personal_data, repeated_passages, secret_scan, sharding, similar_texts

SCHEMA = "doc_id bigint, text string, lang string, source string, bucket string, spans string"


def _docs(spark, texts, lang="xx", source="s"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, "b", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, a shared passage, and odd rows."""
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    own = [[pick.choice(words) for _ in range(pick.randint(1, 120))] for _ in range(40)]
    passage = [pick.choice(words) for _ in range(20)]
    own += [w[:30] + passage + w[30:] for w in own[:10]] + own[5:9]
    for base in own[:12] * 3:
        near = list(base)
        near[pick.randrange(len(near))] = "changed"
        own.append(near)
    return [" ".join(w) for w in own] + [None, "", " \n\t", "one", "one", "A b\x0bC", "z " * 3000]


def _groups(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("few", [0, 100])
def test_similar_groups(spark, texts, few, monkeypatch):
    monkeypatch.setattr(similar_texts, "FEW_PAIRS", few)
    monkeypatch.setattr(similar_texts, "BROADCAST_IDS", 10**6 if few else 0)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    want = _groups(range(len(sets)), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(_docs(spark, texts), bucket_bytes=4000).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_repeated_passages(spark, texts):
    words, first = [(t or "").split() for t in texts], {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = {}
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = repeated_passages.without_repeats(_docs(spark, texts), bucket_bytes=4000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_benchmark_matches(spark, texts, block_bytes):
    items = [" ".join(texts[41].split()[20:45]), "ONE", None, "", texts[3], texts[3]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    windows = {}
    for i, t in enumerate(items):
        w = (t or "").lower().split()
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(i))
    want = {}
    for i, t in enumerate(texts):
        w, hit, met = (t or "").lower().split(), set(), set()
        for window, who in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    met |= who
        want[i] = (len(w), len(hit), sorted(met))
    docs = _docs(spark, texts)
    got = decontamination.benchmark_matches(docs, benchmark, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.hit_spans), r.items) for r in got} == want
    clean = decontamination.without_benchmark(docs, benchmark, block_bytes=block_bytes)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_languages(spark):
    # Made-up sentences of two languages.
    english, german = "the cat and the dog sat on that thing with them", "der hund und die katze schlafen nicht auf dem sofa"
    docs = _docs(spark, [english] * 5, "en").unionByName(_docs(spark, [german] * 5, "de"))
    model = language_id.train(docs)
    asked = _docs(spark, ["that dog and the cat", "die katze und der hund", None, "", "12 34 ...", "，。"])
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(asked, model).collect()}
    assert [got[i][0] for i in range(6)] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in got.values())
    assert language_id.with_known_language(asked, model).count() == 2
    nothing = language_id.train(docs.limit(0))
    # A corpus without any labels keeps all its texts that have a letter.
    assert sorted(r.doc_id for r in language_id.with_known_language(asked, nothing).collect()) == [0, 1]
    assert {r.lang_pred for r in language_id.identify(asked, nothing).collect()} == {"und"}


def test_mixture_of_four_languages(spark):
    """Made-up languages over letters of their own: the shares follow the words."""
    pick, letters = random.Random(6), {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst"}
    word = lambda lang: "".join(pick.choices(letters[lang], k=5))
    docs = [_docs(spark, [" ".join(word(k) for _ in range(400))], k) for k in letters]
    model = language_id.train(docs[0].unionByName(docs[1]).unionByName(docs[2]).unionByName(docs[3]))
    mixed = [k for k, n in zip(letters, (80, 60, 40, 20)) for _ in range(n)]
    pick.shuffle(mixed)
    row = language_id.identify(_docs(spark, [" ".join(map(word, mixed))]), model).first()
    assert row.lang_pred == "aa" and {k: round(v, 1) for k, v in row.languages.items()} == {"aa": 0.4, "bb": 0.3, "cc": 0.2, "dd": 0.1}


def test_windows_told_apart_by_the_second_hash():
    """Made-up word hashes that collide under one multiplier do not under the other."""
    import numpy as np

    from tallyho.llm.words import _STEP, OTHER_STEP, window_hashes

    x = np.array([5, 9], np.uint64)
    y = np.array([6, 9 - int(_STEP) & (2**64 - 1)], np.uint64)
    assert window_hashes(x, 2) == window_hashes(y, 2)
    assert window_hashes(x, 2, step=OTHER_STEP) != window_hashes(y, 2, step=OTHER_STEP)


def test_secrets_behind_layers():
    # The credentials are invented for this test.
    inner = base64.b64encode(b"password=hunter22 ok").decode()
    packed = base64.b64encode(gzip.compress(f"see {inner} é".encode())).decode()
    assert secret_scan.all_spans(f"aa {inner}") == ([], [(3, 0, 27)])
    assert secret_scan.all_spans(f"aa {packed} b") == ([], [(3, 0, 3 + len(packed))])
    assert secret_scan.all_spans("q password%3Dhunter22%20") == ([], [(2, 0, 21)])
    assert secret_scan.all_spans("secret=token: abcdefg") == ([], [])
    plain = [(0, 0, 31), (7, 2, 31)]
    assert secret_scan.all_spans("Token: " + "0a" * 12) == (plain, plain)


def test_secrets_in_every_layer(monkeypatch):
    # The credentials are invented for this test.
    secret = b"password=hunter22"

    def found(data, width=10**9, after=" b"):
        run = base64.b64encode(data).decode()
        run = "\n".join(run[i : i + width] for i in range(0, len(run), width))
        return secret_scan.all_spans(f"aa {run}{after}")[1], [(3, 0, 3 + len(run))]

    for data in (gzip.compress(gzip.compress(secret)), gzip.compress(b"first") + gzip.compress(secret), gzip.compress(secret.decode().encode("utf-16"))):
        for width in (10**9, 76, 20):
            got, expected = found(data, width)
            assert got == expected
    for data in (b"\xef\xbb\xbf" + secret, b"\x0c" + secret, "\xa0".encode() + secret, secret.decode().encode("utf-16"), secret.decode().encode("utf-16-be")):
        assert [kind for _, kind, _ in found(data)[0]] == [0]
    # Across a line end, and before a line that is not part of the run.
    long = b"x" * 50 + b" " + secret + b" " + b"y" * 45
    assert found(long, 76)[0] == [(3 + 68, 0, 3 + 93)]
    assert found(b"x" * 39 + b" " + secret, after="\nNext words")[0] == [(3 + 52, 0, 3 + 76)]
    # Pieces are cut beside secrets and encoded runs, not in them.
    monkeypatch.setattr(secret_scan, "PIECE", 64)
    inner = base64.b64encode(gzip.compress(secret))
    for shift in range(70):
        for hidden in (secret, inner, secret.decode().encode("utf-16-le")):
            got, expected = found(gzip.compress(b"," * shift + hidden + b"," * 200))
            assert got == expected


def test_secrets_in_base64_right_after_a_word():
    # The credentials are invented for this test.
    secret = b"password=hunter22"
    for before in ("/", "id_", "v1_", "a/bc/", "key-0/x_", "user_id_"):
        for data in (secret, gzip.compress(secret), zlib.compress(secret)):
            run = base64.b64encode(data).decode()
            at = 4 + len(before)
            assert secret_scan.all_spans(f"see {before}{run} end")[1] == [(at, 0, at + len(run))]


def plain_secrets(text):
    """The rules for secrets in the open, character by character."""
    found, word = [], "[A-Za-z0-9+/_.=-]"
    for kind, pattern, fits in (
        (0, rf"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?({word}+)", lambda m: len(m[1]) >= 6),
        (1, "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        (2, "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ):
        at, pattern = 0, re.compile(pattern, re.ASCII | (re.IGNORECASE if kind == 0 else 0))
        while at < len(text):
            if m := pattern.match(text, at):
                found += [(m.start(), kind, m.end())] if fits(m) else []
                at = m.end()
            else:
                at += 1
    return sorted(found)


def test_secrets_in_the_open_in_random_texts():
    # Random pieces of made-up credentials.
    pick = random.Random(9)
    pieces = ["password", "PassWd", "secret", "token", "api_key", "apikey", "'", '"', " ", "  ", ":", "=", "AKIA", "ABCD1234", "0a1b2c3d", "ffff", "é", "\n", "x/", "K"]
    hits = 0
    for _ in range(4000):
        text = "".join(pick.choices(pieces, k=pick.randrange(14)))
        assert secret_scan.all_spans(text)[0] == plain_secrets(text), text
        hits += bool(plain_secrets(text))
    assert hits > 200


def test_secret_rows(spark):
    got = secret_scan.find_secrets(_docs(spark, [None, "", "api_key='abcdef'"])).collect()
    assert {r.doc_id: r.spans for r in got} == {0: "", 1: "", 2: "assign:0:15"}


def test_personal_data(spark):
    # Invented addresses and numbers.
    rows = [None, "", "é a.b@c.example.com%x@d.example 10.0.0.256 10.0.0.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (555) 010-0199."]
    got = {r.doc_id: [tuple(s) for s in r.plain or []] for r in personal_data.find_personal_data(_docs(spark, rows)).collect()}
    assert got == {0: [], 1: [], 2: [(0, 2, 19), (0, 19, 31), (1, 43, 51)], 3: [(2, 5, 24)], 4: [(3, 0, 17)]}


def test_loose_personal_data(spark):
    # Invented addresses and numbers, among others that only look like them.
    pick = random.Random(4)
    loose = ["write to jo.doe (at) example.org", "mail jo at example dot com", "host 10[.]0[.]0[.]7", "credit card 3782 822463 10005", "call (555) 010-0199"]
    strict = ["mail a@b.example.com", "host 10.0.0.1", "card 4111 1111 1111 1111", "phone +1 555 010 0199"]
    other = [f"part {pick.randrange(10**14, 10**15)} of 199-{pick.randrange(100, 999)}-{pick.randrange(1000, 9999)} in 900.1.{k}.4 x@y.q{k}" for k in range(60)]
    rows = [*loose, *strict * 10, *other]
    got = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, rows)).collect()}
    found = [[rows[i][s.start : s.end] for s in got[i].found or []] for i in range(len(loose))]
    assert found == [["jo.doe (at) example.org"], ["jo at example dot com"], ["10[.]0[.]0[.]7"], ["3782 822463 10005"], ["(555) 010-0199"]]
    assert not any(got[i].plain for i in range(len(loose)))
    numbers = [s for i in range(len(rows) - len(other), len(rows)) for s in got[i].found or [] if s.kind in (1, 3)]
    assert not numbers


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ("a", "b", None)[i % 3] if i % 2 else "hot") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("size", mixing.size_in_words())
    plan = {r.source: r for r in mixing.plan_mix(docs).collect()}
    taken = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg({"size": "sum"}).toDF("source", "n").collect()}
    total = sum(r.source_size for r in plan.values())
    assert abs(sum(r.target for r in plan.values()) - 1.5 * total) < 1e-6 * total
    for source, r in plan.items():
        assert r.target <= 2 * r.source_size and abs(taken[source] - r.target) <= 7
    assert mixing.mix(docs.limit(0)).count() == 0


def test_texts_without_words_are_not_taken_more_than_twice(spark):
    rows = [(i, "" if i % 4 else "w", "full") for i in range(500)] + [(500 + i, "w " * 500, "large") for i in range(20)]
    counts = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).groupBy("source", "doc_id").count()
    assert {r["count"] for r in counts.where("source = 'full'").collect()} == {2}


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(10)]
    table, fewer = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(map(table.count, range(10))) - min(map(table.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.15 * 1009
    placed = sharding.place(_docs(spark, ["x"] * 50), names, 1009)
    assert placed.count() == 50 and {r.shard for r in placed.collect()} <= set(names)
