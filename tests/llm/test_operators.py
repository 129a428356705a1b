"""Each corpus operator against a brute-force version or an exact round trip, on small made-up rows."""

import hashlib
import itertools
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm import packing, personal_data, shingle_join
from pulseboard.llm.chat_tree import conversation_tree, escape, read_conversations, unescape
from pulseboard.llm.components import connected_components
from pulseboard.llm.embedding_groups import similar_vector_groups
from pulseboard.llm.main_text import main_text, minimum_cut, page_texts
from pulseboard.llm.mixing import due_moment, mix_plan, mixed_documents
from pulseboard.llm.packing import packed_texts, plan_sequences, token_sequences
from pulseboard.llm.personal_data import disclosing_terms, entity_spans, personal_spans, without_personal_data
from pulseboard.llm.quality import clean_documents, good_line, quality_verdicts
from pulseboard.llm.repeated_passages import without_repeated_passages
from pulseboard.llm.shingle_join import similar_text_groups, without_similar_texts
from pulseboard.llm.stored import stored
from pulseboard.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row int, bucket int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random word sequences with exact copies, near copies, a shared passage, and odd values."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(3, 120))) + "." for _ in range(25)]
    texts += [texts[0], texts[1].upper(), texts[2] + " " + passage, texts[3] + "\n" + passage]
    for _ in range(12):
        near = texts[4].split()
        near[rng.randrange(len(near))] = "other"
        texts.append(" ".join(near))
    return texts + [None, "", "  \n", "one", "ONE", "ß é 漢字 \x1f end", "x" * 5000, (passage + "\n") * 40]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with extra columns whose names operators might use themselves."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 1, 2, 3) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).cache()  # one row comes twice


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def reachable(ids, linked) -> dict:
    """The smallest id in reach of each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_shingle_groups(docs, empty):
    sets = {}
    for r in docs.collect():
        words = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = reachable(sets, linked)
    got = similar_text_groups(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert similar_text_groups(empty).count() == 0


def test_only_near_copies_of_kept_texts_go(spark, empty):
    # Made-up words. Each of five texts differs from the next in few words, so only neighbours are similar.
    words = [f"w{i}" for i in range(300)]
    chain = [" ".join(words[k * 20 : k * 20 + 200]) for k in range(5)]
    other, third = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(k, t) for k, t in enumerate(chain)] + [(7, other), (7, third), (7, third), (None, other), (None, "no id, no copy"), (None, None), (8, None)]
    got = without_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(0, chain[0]), (2, chain[2]), (4, chain[4]), (7, other), (7, third), (None, "no id, no copy"), (None, None), (8, None)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert without_similar_texts(empty).count() == 0


def _without_repeats(rows):
    """What the operator should return for (doc_id, text) rows, by brute force."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen: dict[bytes, int] = {}
    for _, t in texts:
        for k in range(len(t) - 199):
            seen[t[k : k + 200]] = seen.get(t[k : k + 200], 0) + 1
    expected = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        left = bytes(b for b, g in zip(t, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        expected.append((i, len(t), len(t) - len(left), spans, hashlib.sha256(left).hexdigest()))
    return sorted(expected)


def test_repeated_passages(docs, empty):
    got = without_repeated_passages(docs).drop("kept").collect()
    assert sorted(map(tuple, got)) == _without_repeats([(r.doc_id, r.text) for r in docs.collect()])
    assert without_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_passages_cut_at_any_place(spark, partitions):
    # Made-up texts: pieces of a few shared passages between filling that differs.
    rnd = random.Random(5)
    pool = ["".join(rnd.choices("abcd é", k=rnd.randint(150, 900))) for _ in range(12)]

    def piece() -> str:
        if rnd.random() < 0.5:
            return "".join(rnd.choices("xyz w", k=rnd.randint(0, 300)))
        shared = rnd.choice(pool)
        return shared[rnd.randint(0, 80) : len(shared) - rnd.randint(0, 80)]

    rows = [(i, "".join(piece() for _ in range(rnd.randint(0, 5)))) for i in range(150)]
    rows += [(900, "a" * 1000), (901, "b" * 200), (902, "c" * 201), (903, None), (904, rows[3][1]), (905, "ab" * 90 + "zz" + "ab" * 100)]
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)).drop("kept")
    assert sorted(map(tuple, got.collect())) == _without_repeats(rows)


def test_quality_rules(docs, empty):
    for r in quality_verdicts(docs).collect():
        text = r.row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 3000 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(covered)
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    kept = clean_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert clean_documents(empty).count() == 0


def test_failing_lines_go(spark):
    prose, last = "This sentence is long enough to be kept, and it ends as it should.", "A second one says something else before it stops."
    text = "\n".join([prose, "Home | About | Contact | Login", "Accept all cookies", last])
    row = clean_documents(spark.createDataFrame([(1, text, 0)], "doc_id long, text string, n_chars long")).first()
    assert row.text == "\n".join([prose, last]) and row.n_chars == len(row.text)


def test_quotes_and_mentions_are_prose(spark):
    prose = [
        "Il a dit « oui » puis « non » avant de quitter la salle.",
        "Он прочитал «Войну и мир» и «Анну Каренину» за одно лето.",
        "Er sagte erst »ja« und dann »nein«, bevor er den Raum verließ.",
        "Hän sanoi ensin »joo» ja sitten »ei» ennen kuin lähti.",
        "She learned JavaScript at school and wrote her first game in it the same year.",
        "The court found that the privacy policy of the company had not named the buyers.",
    ]
    notices = [
        "Home » Products » Shoes » Running shoes for women.",
        "« Older posts | « Archive » | Newer posts »",
        "Please enable JavaScript to view this page.",
        "© 2020 Example Inc. All rights reserved.",
        "By using this site, you agree to our Privacy Policy and Terms of Service.",
    ]
    lines = spark.createDataFrame([(x,) for x in prose + notices], "line string")
    assert [r.line for r in lines.where(good_line(F.col("line"))).collect()] == prose


def test_source_mix(docs, empty):
    plan = mix_plan(docs).collect()
    total = sum(r["size"] for r in plan)
    targets = {(r.source_size, r.target) for r in plan}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for s, t in targets)
    assert all(r.taken <= 2 * r["size"] and all(0 <= m <= 1 for m in r.moments) for r in plan)
    assert sorted(map(str, plan)) == sorted(map(str, mix_plan(docs).collect()))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(r.taken for r in plan)
    assert mix_plan(empty).count() == mixed_documents(empty).count() == 0


def test_mix_moves_texts_once_and_keeps_their_order(spark, monkeypatch):
    """Every copy stands at its planned moment, also where slices and runs are small."""
    from pyspark.sql import functions as F

    from pulseboard.llm import mixing

    monkeypatch.setattr(mixing, "SLICE_ROWS", 40)
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 300)
    source = F.when(F.col("id") % 7 < 4, "a").when(F.col("id") % 7 < 6, "b")
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), source.alias("source"), F.repeat(F.lit("word "), (F.col("id") % 13).cast("int")).alias("text"))
    mixed = mixing.mixed_documents(rows)
    planned = mixing.mix_plan(rows).select("doc_id", F.explode("moments").alias("moment")).collect()
    got = [r.doc_id for r in mixed.collect()]
    assert sorted(got) == sorted(r.doc_id for r in planned)
    moments: dict[int, list[float]] = {}
    for r in sorted(planned, key=lambda r: r.moment):
        moments.setdefault(r.doc_id, []).append(r.moment)
    order = [moments[d].pop(0) for d in got]
    assert order == sorted(order)
    plan = mixed._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert sum("Exchange" in line and "Broadcast" not in line for line in plan.splitlines()) == 1


def test_demand_is_inverted(spark):
    """Where weights fall from 1.5 to 0.5, half of the demand is met before half of the time."""
    from pyspark.sql import functions as F

    rows = spark.range(101).select((F.col("id") / 100).alias("share")).select("share", due_moment(F.col("share"), F.lit(0), ((1.5, 0.5),)).alias("t"))
    for share, t in rows.collect():
        assert 1.5 * t - 0.5 * t * t == pytest.approx(share, abs=1e-9)


def test_packing(docs, empty, monkeypatch):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = packed_texts(docs, capacity=64, with_ids=True).cache()
    rows = packed.collect()
    for r in {r.doc_id: r for r in docs.collect()}.values():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        pieces = {p.piece: p for p in rows if p.doc_id == r.doc_id}
        assert b"".join(pieces[k].ids for k in range(len(pieces))) == ids
        assert all(zlib.crc32(p.ids) == p.ids_crc32 and p.start == 64 * k for k, p in pieces.items())
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert all(len(s.ids) == 4 * s.length for s in token_sequences(packed).collect())
    assert packed_texts(empty).count() == 0


def test_packing_stores_no_copy_of_the_ids(docs, monkeypatch):
    kept = []
    monkeypatch.setattr(packing, "stored", lambda rows, name: kept.extend(rows.columns) or stored(rows, name))
    packed = packed_texts(docs, capacity=64, with_ids=True)
    assert "length" in kept and "ids" not in kept
    assert packed.select("doc_id", "piece", "sequence_id", "offset").exceptAll(packed_texts(docs, capacity=64).select("doc_id", "piece", "sequence_id", "offset")).isEmpty()


def test_packing_holds_few_ids_at_a_time_in_python(spark, docs, monkeypatch):
    runs = []
    monkeypatch.setattr(packing, "lean", lambda run: runs.append(run) or run)
    packed = packed_texts(docs, with_ids=True)
    texts = pa.array(["some words of a made-up text " * 100] * 3000)
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), texts, pa.nulls(3000, pa.float64())], ["doc_id", "text", "position"])
    parts = list(runs[-1](iter([batch])))
    assert [i for part in parts for i in part["doc_id"].to_pylist()] == list(range(3000))
    assert max(part["ids"].nbytes for part in parts) < 3 << 20 < sum(part["ids"].nbytes for part in parts)
    # Where pieces get their places, Python sees no ids.
    assert packed._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_unlike_texts_are_ruled_out_before_their_shingles_move(spark, monkeypatch):
    # Made-up words. Every text shares two thirds of its words with the others, in one passage: alike, but not enough.
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10**6)}"
    passage = " ".join(word() for _ in range(1200))
    texts = [passage + " " + " ".join(word() for _ in range(600)) for _ in range(12)]
    texts.append(texts[0] + " " + " ".join(word() for _ in range(200)))
    sizes = {}

    def counted(rows, name):
        out = stored(rows, name)
        sizes[name] = sizes.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(shingle_join, "stored", counted)
    got = {r.doc_id: r.component_id for r in similar_text_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: i % 12 for i in range(13)}
    assert sizes["likely-pairs"] == 1


def test_many_near_copies_are_tied_with_few_pairs(spark, monkeypatch):
    # Made-up words. Every text is a copy of one original: the first forty with many words replaced, the others with few.
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    original, texts = [word() for _ in range(160)], []
    for k in range(240):
        copy = list(original)
        for _ in range(12 if k < 40 else rng.randrange(5)):
            copy[rng.randrange(160)] = word()
        texts.append(" ".join(copy))
    sizes = {}

    def counted(rows, name):
        out = stored(rows, name)
        sizes[name] = sizes.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(shingle_join, "stored", counted)
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in enumerate(t.split() for t in texts)}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(linked) > 3000
    got = {r.doc_id: r.component_id for r in similar_text_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == reachable(sets, linked)
    assert sizes["likely-pairs"] < 5 * len(texts)


def test_shingles_of_pairs_already_compared_are_left_out(spark, monkeypatch):
    # Made-up words. The two texts of a pair share seven tenths of their shingles: alike, but not enough.
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(10**6)}"
    texts = []
    for _ in range(10):
        passage = " ".join(word() for _ in range(700))
        texts += [passage + " " + " ".join(word() for _ in range(150)) for _ in range(2)]
    sizes = {}

    def counted(rows, name):
        out = stored(rows, name)
        sizes[name] = sizes.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(shingle_join, "stored", counted)
    got = {r.doc_id: r.component_id for r in similar_text_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(20)}
    assert sizes["open-prefixes"] < sizes["prefixes"] / 20


def test_long_chains_are_judged_many_texts_at_a_time(spark, monkeypatch):
    # Made-up words. Each text differs from the next in few words, so only neighbours are similar.
    words = [f"w{i}" for i in range(600)]
    chain = [(k, " ".join(words[k * 20 : k * 20 + 200])) for k in range(20)]
    passes = []
    judged = shingle_join._judged
    monkeypatch.setattr(shingle_join, "HEADS", 7)
    monkeypatch.setattr(shingle_join, "_judged", lambda *a: passes.append(1) or judged(*a))
    got = without_similar_texts(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(0, 20, 2))
    assert len(passes) == 3


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 150), rng.randrange(50, 150)) for _ in range(60)] + [(7, 7), (None, 3)]
    own = [(a, b) for a, b in links if a is not None and a != b]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == reachable({i for pair in own for i in pair}, own)
    assert len(got) == len({i for pair in own for i in pair})


@pytest.mark.parametrize("n, m", [(300, 300), (250, 300), (500, 530), (3000, 2600), (40, 48)])
def test_signatures_differ_in_no_more_bits_than_sets_do_in_shingles(spark, n, m):
    draw = np.random.default_rng(n)
    grams = np.unique(draw.integers(0, 2**63, n + m).astype(np.uint64))
    a, b = grams[:n], grams[n // 5 : n // 5 + m]
    signs = [[int(w) for w in shingle_join._parity(s, shingle_join._long_words(len(s)))] for s in (a, b)]
    apart = spark.createDataFrame([tuple(signs)], "a array<long>, b array<long>").select(shingle_join._bits_apart("a", "b")).first()[0]
    differ = len(np.setxor1d(a, b))
    assert differ / 2 < apart <= differ


def test_plan_beats_best_fit():
    """10 + 6 and 8 + 8 fill both sequences; taking the largest that fits wastes room."""
    assert sum(n for _, n in plan_sequences({6: 4, 5: 2, 4: 4, 3: 2}, 14)) == 4
    assert plan_sequences({}, 16) == []


def test_personal_data(spark, docs, empty):
    # Made-up addresses and numbers; the card number is a published test value.
    text = "é mail a.b@c.example.com, ip 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    assert [(k, text[a:b]) for k, a, b in entity_spans(text)] == [
        ("email", "a.b@c.example.com"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    row = without_personal_data(spark.createDataFrame([(1, text, 0)], "doc_id long, text string, n_chars long")).first()
    assert row.text == "é mail [email], ip 10.0.0.300 or [ip], card [card], call [phone]."
    assert personal_spans(docs).count() == docs.count() and personal_spans(empty).count() == 0


def test_terms_that_give_an_entity_away(spark):
    # Made up: one nickname always stands beside one address, among words that change.
    rng = random.Random(1)
    filler = lambda: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(9))
    texts = [f"{filler()} quickfox x@y.example.com {filler()}" for _ in range(6)] + ["then quickfox left"] + [filler() for _ in range(200)]
    found = personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    terms = {r.text[s.start : s.end] for r in found for s in r.spans if s.kind == "term"}
    assert terms == {"quickfox"}


def test_terms_beside_much_used_entities(spark):
    # Made up: a name beside one address and another in a fixed signature, among words that recur; copies of one text are no evidence.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    share = [1 / (k + 1) for k in range(len(words))]
    some = lambda k: " ".join(rng.choices(words, share, k=k))
    copy = f"{some(40)} wobblenut copied@y.example.com {some(40)}"
    texts = [f"{some(12)} quickfox x@y.example.com {some(12)}" for _ in range(1000)]
    texts += [f"{some(30)} kindly greets you from our office in town lazydog s@y.example.com" for _ in range(50)]
    texts += [copy] * 20 + [some(40) for _ in range(3000)]
    found = {r.term for r in disclosing_terms(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found == {"quickfox", "lazydog", *"kindly greets you from our office town".split()}


def test_toxicity(spark, empty):
    # Made-up words stand for insults.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=60)
        if i % 5 == 0:
            for _ in range(4):
                text[rng.randrange(60)] = rng.choice(["zork", "blarg", "fnord"])
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)] + [(900, None)], "doc_id long, toxic int")
    scores = toxicity_scores(docs, labels).collect()
    held = [r for r in scores if r.held_out and r.doc_id < 900]
    assert len(scores) == 902 and all(0 <= r.score <= 1 for r in scores)
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_toxic_words_of_few_texts_are_learnt(spark):
    # Made-up words stand for insults; each of them is in a few training texts only.
    rng = random.Random(8)
    words, insults = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)], [f"zork{i}" for i in range(60)]
    rows = []
    for i in range(1500):
        text = rng.choices(words, k=60)
        if i % 5 == 0:
            for at in rng.sample(range(60), 2):
                text[at] = rng.choice(insults)
        rows.append((i, " ".join(text)))
    scores = toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1500)], "doc_id long, toxic int"))
    held = [(r.doc_id % 5 == 0, r.predicted) for r in scores.collect() if r.held_out]
    toxic, plain = ([p for t, p in held if t is want] for want in (True, False))
    assert sum(toxic) >= 0.8 * len(toxic) and sum(plain) <= 0.03 * len(plain), (sum(toxic), len(toxic), sum(plain), len(plain))


def _checked_tree(nodes):
    """The nodes by id, after comparing places and ancestors with a walk from parent to parent."""
    tree = {bytes(n.node): n for n in nodes.collect()}
    end = 0
    open_nodes = []
    for n in sorted(tree.values(), key=lambda n: n.offset):
        assert n.offset == end  # no gap
        end += n.n_tokens
        while open_nodes and open_nodes[-1].node != n.parent:
            open_nodes.pop()
        assert len(open_nodes) == n.depth  # depth first: the parent is still open
        assert n.position == (open_nodes[-1].position + open_nodes[-1].n_tokens if open_nodes else 0)
        if n.depth < 50:
            above = [t for a in open_nodes for t in range(a.offset, a.offset + a.n_tokens)]
            assert above == [t for i in n.attends for t in range(i.start, i.end)]
        open_nodes.append(n)
    return tree


def test_chat_tree_of_many_shared_beginnings(spark):
    # Made-up turns of few kinds, so that conversations share beginnings, end inside others or are copies.
    rnd = random.Random(3)
    talks = {c: [(rnd.choice(["user", "assistant"]), rnd.choice("ab")) for _ in range(rnd.randint(1, 7))] for c in range(120)}
    talks[None] = [("user", "a")] * 3
    # Equal turn numbers are taken by role and text.
    talks[500] = [("assistant", "x"), ("assistant", "y"), ("user", "x")]
    rows = [(c, 0 if c == 500 else t, *said) for c, talk in talks.items() for t, said in enumerate(talk)]
    rnd.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("clash"))
    nodes, turns = conversation_tree(table)
    assert len(_checked_tree(nodes)) == len({tuple(t[: k + 1]) for t in talks.values() for k in range(len(t))})
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read_conversations(nodes, turns).collect()} == talks


def test_chat_tree_of_a_very_long_conversation(spark):
    # Made up: 10,000 turns, and a second conversation that leaves the first one half way.
    rows = [(c, t, "user", f"{t}" if c == 1 or t < 5000 else "other") for c, n in ((1, 10_000), (2, 5_003)) for t in range(n)]
    nodes, turns = conversation_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    tree = _checked_tree(nodes)
    assert len(tree) == 10_003 and max(len(n.attends) for n in tree.values()) <= 2
    assert {r.conv_id: r.n_turns for r in read_conversations(nodes, turns).collect()} == {1: 10_000, 2: 5_003}


def test_chat_round_trip(spark):
    # Made-up turns with control strings of chat templates.
    tricky = "</turn>\n<turn assistant>\\l \\ <|endoftext|> é"
    assert unescape(escape(tricky)) == tricky and "<" not in escape(tricky)
    rows = [(1, 0, "system", "s"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (2, 0, "system", "s"), (2, 1, "user", None), (3, 0, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, leaves = conversation_tree(table)
    got = {r.conv_id: r for r in read_conversations(nodes, leaves).collect()}
    assert [tuple(t) for t in got[1].turns] == [("system", "s"), ("user", tricky), ("assistant", tricky)]
    assert got[1].loss == ["", "", tricky] and got[2].turns[1].text == ""
    assert len(_checked_tree(nodes)) == 5  # the shared first turn is there once
    assert conversation_tree(table.limit(0))[0].count() == 0


def test_embedding_groups(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.2 * rng.standard_normal((20, 16)), base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0, None])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = reachable(range(len(vectors)), [tuple(map(int, p)) for p in np.argwhere(np.triu(near, 1))])
    got = {r.vec_id: r for r in similar_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(100, 104))


def test_minimum_cut_is_minimal():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        values = [rng.uniform(-2, 2) for _ in range(n)]
        ties = {(a, b): rng.uniform(0, 2) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.6}
        cost = lambda keep: sum(abs(v) for v, k in zip(values, keep) if (v > 0) != k) + sum(w for (a, b), w in ties.items() if keep[a] != keep[b])
        best = min(cost(k) for k in itertools.product([False, True], repeat=n))
        assert cost(minimum_cut(values, ties)) == pytest.approx(best)


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        "<article><h1>News &amp; views</h1><p class='lead'>First   paragraph with <b>some</b> words.<p>Second one, a bit longer than the first."
        "<div class='comments'><p>Reader says this is a very good article indeed.</p></div></article><footer>&copy; us</footer>"
    )
    assert main_text(page) == "News & views\n\nFirst paragraph with some words.\n\nSecond one, a bit longer than the first."
    rows = page_texts(spark.createDataFrame([(1, "u", None), (2, None, "<<p a='")], "page_id long, url string, html string")).collect()
    assert rows[0].text == "" and len(rows) == 2


def test_wrappers_with_common_attributes_keep_the_article():
    prose = "This paragraph of the article has a good number of words, and it goes on for a while before it ends. "
    article = "".join(f"<p>{k} {prose * 2}</p>" for k in range(4))
    comments = "<div class='comments'><p>Reader says this is a very good article indeed.</p></div>"
    for wrapper in (
        "body style='overflow:hidden'", "div class='overflow-hidden'", "div aria-hidden='false'", "div class='content has-sidebar'",
        "div class='post no-comments'", "div class='widget'", "form",
    ):
        text = main_text(f"<nav><a href='/'>Home</a></nav><{wrapper}>{article}{comments}</{wrapper.split()[0]}><footer>&copy; us</footer>")
        assert text.count("This paragraph") == 8 and "Reader" not in text, wrapper
    for hidden in ("div hidden", "div aria-hidden='true'", "div style='display: none'"):
        assert main_text(f"<{hidden}>{article}</div>") == "", hidden


def test_short_articles_bring_in_nothing_else():
    comment = "<p>A reader writes at length about what was said above, and then goes on about something else altogether.</p>"
    beside = (
        f"<div class='comments'>{comment * 6}</div><div class='cookie-notice'>{comment * 3}</div><footer>{comment * 4}</footer>"
        f"<aside>{comment * 4}</aside><section id='respond' class='comment-list'>{comment * 9}</section>"
    )
    for article in ("It rained.", "It rained for the whole of the day, and then for the night. " * 4):
        assert main_text(f"<nav><a href='/'>Home</a></nav><article><p>{article}</p></article>{beside}") == article.strip()
        assert main_text(f"<article><p>{article}</p>{beside}</article>") == article.strip()
    assert main_text(beside) == ""


def test_an_article_keeps_its_headline_and_sections():
    prose = "This paragraph of the article has a good number of words, and it goes on for a while before it ends."
    for header in ("header class='entry-header'", "div class='article-header'", "div class='header'", "header"):
        page = f"<header><h2>Site name</h2></header><article><{header}><h1>The headline</h1></{header.split()[0]}><p>{prose}</p></article>"
        assert main_text(page) == f"The headline\n\n{prose}", header
    for name in ("job-search-tips", "social-history", "commentary", "meta-analysis"):
        page = f"<article><p>{prose}</p><section class='{name}'><p>{prose} Indeed.</p></section><div class='share-buttons'>Send this to a friend now.</div></article>"
        assert main_text(page) == f"{prose}\n\n{prose} Indeed.", name


@pytest.mark.parametrize("run", ["<a ", "<div>", "<div class='widget'>", "<form>x", "<p>word ", "</b", "<div></p>", "<script ", "<!", "<a b='", "<li><ul>"])
def test_long_runs_of_unclosed_tags_take_seconds(run):
    started = time.monotonic()
    main_text("<article><p>It rained for the whole of the day.</p></article>" + run * (1_000_000 // len(run)))
    assert time.monotonic() - started < 20


def test_terms_are_dealt_into_blocks_by_hash(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "TERMS_AT_ONCE", 10)
    terms = {f"term{i}" for i in range(95)}
    blocks = list(personal_data._blocks(spark.createDataFrame([(t,) for t in terms], "term string")))
    assert len(blocks) == 10 and sum(map(len, blocks)) == 95 and frozenset().union(*blocks) == terms
