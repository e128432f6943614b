"""Token files, packing, hard negatives and spelling variants against brute force, on made-up rows with odd ones among them."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from savorank.llm.hard_negatives import mine_hard_negatives
from savorank.llm.packing import pack_documents
from savorank.llm.spelling_variants import count_words, group_variants
from savorank.llm.token_files import read_tokens, write_tokens
from savorank.session import fresh_dir


@pytest.fixture(scope="module")
def tokenizer_file(tmp_path_factory):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({str(i): i for i in range(10, 60)} | {"?": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = tmp_path_factory.mktemp("tokenizer") / "numbers.json"
    tokenizer.save(str(path))
    return str(path)


def test_token_files_round_trip(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr("savorank.llm.token_files.PIECE_BYTES", 30)
    texts = {7: "11 12 nine", 2: None, 5: "", 3: "44 " * 5000, None: "13", 4: "  59\n10 "}
    rows = [(i, t, -1) for i, t in texts.items()] + [(7, "11 12 nine", -1), (7, "50", -1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int")
    path = f"{fresh_dir(spark, 'tokens')}/documents"
    write_tokens(documents.repartition(3), path, tokenizer_file, 1)
    found = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == [None, 2, 3, 4, 5, 7, 7, 7]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert Counter((r.id, *r.tokens) for r in found) == Counter(
        (i, *(int(w) if w.isdigit() else 2 for w in (t or "").split()), 1) for i, t, _ in rows)
    write_tokens(documents.limit(0), f"{path}-empty", tokenizer_file, 1)
    assert read_tokens(spark, f"{path}-empty").count() == 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_packed_sequences_hold_every_token_once(spark, tokenizer_file, partitions):
    rng = random.Random(partitions)
    texts = [[str(rng.randrange(10, 60)) for _ in range(rng.choice([0, 1, 3, 7, 40]))] for _ in range(40)]
    rows = [(i, " ".join(t) or None, "x", -1) for i, t in enumerate(texts)] + [(0, " ".join(texts[0]), "x", -1), (None, "11", "x", -1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string, sequence_id long")
    packed = sorted(pack_documents(documents.repartition(partitions), tokenizer_file, 1, 16).collect())
    assert [r.sequence_id for r in packed] == list(range(len(packed)))
    whole, found = Counter(), {}
    for row in packed:
        tokens = np.frombuffer(row.tokens, "<u4").tolist()
        assert len(tokens) == 16 or row is packed[-1]
        assert [p.offset for p in row.pieces] == np.cumsum([0] + [p.length for p in row.pieces])[:-1].tolist()
        assert sum(p.length for p in row.pieces) == len(tokens)
        for piece in row.pieces:
            document = found.pop(piece.id, [])
            assert len(document) == piece.start
            document += tokens[piece.offset:piece.offset + piece.length]
            if len(document) == piece.doc_tokens:
                whole[piece.id, *document] += 1
            else:
                found[piece.id] = document
    assert not found
    assert whole == Counter((i, *map(int, (t or "").split()), 1) for i, t, *_ in rows)


def test_packing_nothing(spark, tokenizer_file):
    assert pack_documents(spark.createDataFrame([], "doc_id string, text string"), tokenizer_file, 1).count() == 0


def all_hard_negatives(rows, anchors, positives, negatives, window):
    """Expected rows by comparing each anchor with everything."""
    rows = [(i, label, [math.floor(4 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = Counter()
    for at, (anchor, label, vector) in enumerate(rows):
        if anchor % anchors:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, n) for n, (i, _, v) in enumerate(rows) if n != at)
        for score, positive, _ in [s for s in scores if rows[s[2]][1] == label][:positives]:
            inside = [s for s in scores if rows[s[2]][1] != label and window[0] * -score <= 100 * -s[0] <= window[1] * -score]
            for rank, (negative_score, negative, _) in enumerate(inside[:negatives], 1):
                found[anchor, positive, rank, negative, -score, -negative_score] += 1
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_hard_negatives_equal_brute_force(spark, seed, monkeypatch):
    for name, size in (("GROUP_ROWS", 60), ("GROUP_ANCHORS", 10), ("SMALL_ROWS", 20)):
        monkeypatch.setattr(f"savorank.llm.hard_negatives.{name}", size)  # several groups of these few rows
    rng = random.Random(seed)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.gauss(0.5, 1) for _ in range(12)]) for i in range(150)]
    rows += [(200 + i, rng.randrange(3), v) for i, (_, _, v) in enumerate(rows[:20])]  # equal vectors, equal scores
    rows += [(300, 1, None), (310, None, rows[0][2]), (320, 1, [math.nan] * 12), (330, 1, [None] + [1.0] * 11),
             (340, 0, [math.inf] + [1.0] * 11), (None, 1, rows[0][2]), (350, 9, [0.0] * 12)]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], "vec_id long, label int, embedding array<double>, anchor string, number int")
    got = mine_hard_negatives(table, "vec_id % 10 = 0", 3, 4, scale=4.0)
    assert Counter(map(tuple, got.collect())) == all_hard_negatives(rows, 10, 3, 4, (30, 90))
    assert mine_hard_negatives(table.limit(0), "true").count() == 0
    assert mine_hard_negatives(table, "vec_id = -1").count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (a[same + 1:] == b[same:] or (len(a) == len(b) and a[same + 1:] == b[same + 1:]))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    bases = ["".join(rng.choices("abcdé", k=rng.choice([6, 7, 8, 30]))) for _ in range(40)] + ["aaaaaaa"]
    counts = Counter({b: rng.choice([30, 200, 1200]) for b in bases})
    for base in bases * 3:
        at = rng.randrange(len(base))
        variant = base[:at] + rng.choice(["", "x", "xa"]) + base[at + 1:]
        counts[variant] += rng.choice([1, 5, 6, 40])
        counts[variant[:-1]] += rng.choice([1, 5])
    words = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    forms = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    forms = {w: f for w, f in forms.items() if words[f] >= 5 * words[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x"), ("", 9, "x"), ("ab", None, "x")],
                                  "word string, n long, near string")
    got = group_variants(table).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert any(f in forms for f in forms.values())  # some forms lead on
    assert group_variants(table.limit(0)).count() == 0


def test_count_words(spark, monkeypatch):
    monkeypatch.setattr("savorank.llm.spelling_variants.MOST_COUNTED", 2)
    texts = ["Straße, STRASSE strasse", None, "", "short Élan élan4strasse", "kitchens " * 50_000]
    counted = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {(r.word, r.n) for r in counted.collect()} == {("straße", 1), ("strasse", 3), ("kitchens", 50_000)}
    assert count_words(spark.createDataFrame([], "text string").select(F.col("text"))).count() == 0
