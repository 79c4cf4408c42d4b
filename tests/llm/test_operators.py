"""Each operator against a plain version or an exact round trip. All texts and personal data are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewlake.llm import (bloom_fingerprint, jaccard_join, line_rules, ngram_quality, packing, personal_data, phrase_dedup,
                          rank_queue_bpe, token_files, wrapper_induction)

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, source string, lang string, start string, n long, kept string"


def _texts(seed=0, n=60):
    """Invented sentences with exact copies, near copies, shared passages and odd texts."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("aeioustnrdlé", k=chance.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(chance.choices(words, k=chance.randint(30, 120))) for _ in range(n)]
    shared = " ".join(chance.choices(words, k=20))
    for i in range(0, n, 7):
        texts[i] = f"{texts[i]}\n{shared}. {texts[(i + 1) % n][:60]}"
    for i in range(3, n, 5):
        copy = texts[i - 1].split(" ")
        copy[chance.randrange(len(copy))] = "other"
        texts[i] = " ".join(copy)
    return [*texts, texts[2], texts[2], "", None, " ", "a", "a b", "a b", "a  b \n\n  c", "ab" * 300, "🙂é" * 60]


def _docs(spark, texts):
    rows = [(i, t, f"h{i % 2}" if i % 9 else None, "xx" if i % 4 else None, "s", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


OPERATORS = {
    "packing": lambda d: packing.pack_documents(d, f"{FOLDER}/byte_bpe_50k.json"),
    "personal": personal_data.find_personal_data,
    "quality": lambda d: ngram_quality.judge_quality(d, d.select("doc_id").limit(3)),
    "bpe": lambda d: rank_queue_bpe.encode_documents(d, f"{FOLDER}/byte_bpe_multi_50k.tiktoken"),
    "next": bloom_fingerprint.with_next_text,
    "passages": phrase_dedup.remove_repeats,
    "rules": line_rules.judge_documents,
    "links": jaccard_join.link_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_null_ids_and_repeated_rows(spark, name):
    empty = spark.createDataFrame([], SCHEMA)
    assert OPERATORS[name](empty).count() == 0
    odd = [(None, None, None, None, None, None, None), (None, "x y", "h", "xx", "s", 1, "k"), *[(7, "some text " * 9, "h", None, "s", 1, "k")] * 2]
    assert OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).count() >= 1


def test_packing_keeps_every_id_once(spark):
    from tokenizers import Tokenizer

    texts = _texts()
    rows = packing.pack_documents(_docs(spark, texts), f"{FOLDER}/byte_bpe_50k.json", capacity=256, sequences_at_once=4).collect()
    plain = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    places = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 256 and sum(n < 256 for n in places.values()) <= 3  # one for each task


def test_placing_balances_cost():
    pieces = packing.place([90, 80, 20, 10, 250], 100)
    assert sorted(p[2] for p in pieces if p[0] == 4) == [50, 100, 100] and len({p[3] for p in pieces}) == 5


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    texts, path, file = _texts(), f"{tmp_path}/t", f"{FOLDER}/word_bpe_49k.json"
    token_files.write_token_files(_docs(spark, texts), path, file, ids_in_block=500)
    rows = token_files.read_token_files(spark, path, "doc_id long, start long, ids array<long>", lambda i, at, ids: (i, at, ids.tolist())).collect()
    plain, start = Tokenizer.from_file(file), 0
    assert len(rows) == len(texts)
    for r in sorted(rows):
        assert (r.start, r.ids) == (start, [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2])
        start += len(r.ids)


@pytest.mark.parametrize("most", [1, 70, 10**12])
def test_rising_numbers(most):
    numbers = sorted(random.Random(most).randrange(most) for _ in range(700))
    coded = token_files.RisingNumbers.from_bytes(token_files.RisingNumbers.of(numbers).to_bytes())
    assert coded.all().tolist() == numbers == [coded.select(k) for k in range(700)]


def test_rank_queue_encodes_as_tiktoken(spark):
    import tiktoken

    file = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    bpe = rank_queue_bpe.load_ranks(file).bpe
    plain = tiktoken.Encoding("t", pat_str=rank_queue_bpe.BYTE_LEVEL_WORDS, mergeable_ranks=bpe.tokens, special_tokens={})
    texts = [*_texts(), "a" * 5001, "abab" * 700 + "a", " " * 99 + "x"]
    rows = rank_queue_bpe.decode_documents(rank_queue_bpe.encode_documents(_docs(spark, texts), file), file).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded.decode() == (texts[r.doc_id] or "")


def test_fingerprints_count_what_differs():
    chance = random.Random(1)
    sides = [[sorted(chance.choices(range(10**9), k=k)) for k in (0, 3, 40, 900)] for _ in range(2)]
    sides[1][2] = sorted(sides[0][2][:30] + [5, 5])
    apart = bloom_fingerprint.differing(bloom_fingerprint.flat(sides[0]), bloom_fingerprint.flat(sides[1]), 4)
    assert apart.tolist() == [0, 6, 12, 1800]


def test_next_text_goes_round(spark):
    rows = bloom_fingerprint.with_next_text(_docs(spark, _texts())).collect()
    texts = [t or "" for t in _texts()]
    assert len(rows) == len(texts) and all(r.next == texts[r.doc_id - 1] for r in rows)


def test_repeated_passages(spark):
    texts = [(t or "").encode() for t in _texts()]
    seen = set()
    want = {}
    for i, data in enumerate(texts):
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, x in enumerate(own) if x in seen for j in range(50)}
        seen.update(own)
        want[i] = (len(data), len(gone), bytes(c for k, c in enumerate(data) if k not in gone))
    rows = phrase_dedup.remove_repeats(_docs(spark, _texts())).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept) for r in rows} == want


@pytest.mark.parametrize(("words", "percent", "in_block"), [(3, 90, 4000), (5, 80, 4000), (3, 90, 2)])
def test_links_lose_no_pair(spark, monkeypatch, words, percent, in_block):
    monkeypatch.setattr(jaccard_join, "IN_BLOCK", in_block)
    sets = []
    for t in _texts():
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = jaccard_join.link_documents(_docs(spark, _texts()), words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) <= len(group) - 8  # the texts do have copies


def test_personal_data_and_learned_identifiers(spark):
    texts = ["a@b.c_d@e.fg x..@y.z.w é🙂 q@w.e", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255", "4111 1111 1111 1111 4111-1111-1111-1112",
             "+1 (555) 555-1234 +1((( +49 30 1234567.+1 2", "7 " * 3000, "9" * 20000, *[f"account: user{k}@mail.example" for k in range(20)], "account: QX-774411"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for i, text in enumerate(texts):
        for kind, pattern in plain.items():
            want = [m.span() for m in re.finditer(pattern, text) if kind == "email" or 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
            assert [(s.start, s.end) for s in rows[i].base if s.kind == kind] == want
    assert [s.value for s in rows[1].base] == ["1.2.3.4", "5.6.7.8", "01.002.3.255"]
    assert [s.value for s in rows[2].base] == []  # two numbers with one space between are one long number
    assert [s.value for s in rows[26].learned] == ["QX-774411"]


def test_patterns_before_few_phones_teach_nothing(spark):
    phones = [f"+1 555 010 {k:04}" for k in range(30)]
    orders = [f"AB-{k:05}" for k in range(15)]
    few = [f"{word} {x}" for word in ("number:", "no:") for x in (*phones[:8], *orders)]
    most = [f"call {x}" for x in (*phones, "XY-00001", "XY-00002")] + [f"reach {x}" for x in (*phones[:7], "XY-00001", "XY-00002", "ZZ-00003")]
    rows = personal_data.find_personal_data(_docs(spark, [*few, *most])).collect()
    assert sorted(s.value for r in rows for s in r.learned) == ["XY-00001", "XY-00001", "XY-00002", "XY-00002", "ZZ-00003"]


def test_secrets_teach_their_labels(spark):
    keys = [f"{k:02}ab34cd56ef" * 4 for k in range(12)]  # made up for the test
    texts = [*[f'so it is. token = "{k}" and more' for k in keys], "my token = 'x1y2z3'", 'the token = "QX-77441" here', "api_key: aaaabbbbccccdddd",
             f"commit {keys[0]} of the day", "monkey business = 12"]
    found = {r.doc_id: [(s.kind, s.value) for s in r.learned] for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert [found[i] for i in range(12)] == [[("secret", k)] for k in keys]
    assert [found[i] for i in range(12, 17)] == [[], [("id", "QX-77441")], [], [], []]


def test_quality_keeps_good_text_and_drops_noise(spark):
    good = [t for t in _texts(3, 200) if t and len(t) > 100 and t[0] != "🙂" and t[:4] != "abab"]
    noise = ["%% &&& ### " * 30, "XQ!! ZZ!! " * 40, f"{good[0].split()[0]} " * 60]
    docs = _docs(spark, [*good, *noise, None])
    rows = ngram_quality.judge_quality(docs, docs.where(f"doc_id < {len(good) // 2}").select("doc_id")).collect()
    dropped = {r.doc_id for r in rows if not r.kept}
    assert {len(good) + k for k in range(4)} <= dropped and len(dropped) <= 4 + len(good) // 50


def plain_perplexities(texts, trusted):
    """An interpolated modified Kneser-Ney model of word pairs, word by word; pairs of one trusted text alone are unseen to it."""
    def cut(t):
        return ["|", *t.lower().split(), "|"]

    def taken(counts):
        n = [max(1, sum(c == k for c in counts)) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *[min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3)]]

    rows = {i: Counter(zip(cut(texts[i]), cut(texts[i])[1:], strict=False)) for i in trusted}
    pairs, docs = sum(rows.values(), Counter()), Counter(p for r in rows.values() for p in r)
    before, less = Counter(b for _, b in pairs), taken(pairs.values())
    low = taken(before.values())
    mean = sum(low[min(n, 3)] for n in before.values()) / len(before)
    total, freed = Counter(), Counter()
    for (a, _), c in pairs.items():
        total[a] += c
        freed[a] += less[min(c, 3)]
    out = []
    for i, text in enumerate(texts):
        logs = []
        for a, b in zip(cut(text), cut(text)[1:], strict=False):
            word = (before[b] - low[min(before[b], 3)] + mean) / len(pairs)
            c = 0 if i in rows and docs[a, b] == 1 else pairs[a, b]
            logs.append(math.log((c - less[min(c, 3)]) / total[a] + freed[a] / total[a] * word if a in total else word))
        out.append(math.exp(-sum(logs) / len(logs)))
    return out


def test_perplexity_is_that_of_a_plain_model(spark, monkeypatch):
    texts = [t or "" for t in _texts(4)]
    docs, good = _docs(spark, texts), [i for i in range(40) if i % 3]
    trusted = spark.createDataFrame([(i,) for i in good], "doc_id long")
    want = plain_perplexities(texts, good)
    rows = {r.doc_id: r.perplexity for r in ngram_quality.judge_quality(docs, trusted).collect()}
    assert rows == {i: pytest.approx(p, rel=1e-4) if texts[i] else None for i, p in enumerate(want)}
    monkeypatch.setattr(ngram_quality, "IN_SHARD", 5000)  # each shard estimates the discounts of its own words
    rows = {r.doc_id: r.perplexity for r in ngram_quality.judge_quality(docs, trusted).collect()}
    assert rows == {i: pytest.approx(p, rel=0.1) if texts[i] else None for i, p in enumerate(want)}


def test_copies_of_all_rows_reject_no_good_text(spark):
    good = [t for t in _texts(3, 200) if t and len(t) > 100 and t[0] != "🙂" and t[:4] != "abab"]
    docs = _docs(spark, [*good, "%% &&& ### " * 30])
    copies = docs.union(docs).union(docs.withColumn("doc_id", F.col("doc_id") + 1000))
    rows = ngram_quality.judge_quality(copies, copies.where(f"doc_id % 1000 < {len(good) // 2}").select("doc_id")).collect()
    dropped = {r.doc_id for r in rows if not r.kept}
    assert {len(good), len(good) + 1000} <= dropped and len(dropped) <= 2 + len(good) // 25


def test_words_in_the_wrong_order_are_noise_in_any_script(spark):
    """Texts of made-up words in a fixed order, and the same words shuffled."""
    chance = random.Random(6)
    for words in (["".join(chance.choices("абвгдежз", k=5)) + " " for _ in range(60)], [chr(0x4e00 + k) for k in range(60)]):
        good = ["".join(words[(s + k) % 60] for k in range(50)) for s in range(60)]
        docs = _docs(spark, [*good, *["".join(chance.sample(words, 50)) for _ in range(5)]]).withColumn("lang", F.lit("xx"))
        rows = ngram_quality.judge_quality(docs, docs.where("doc_id < 50").select("doc_id")).collect()
        assert {r.doc_id for r in rows if not r.kept} == set(range(60, 65))


def test_variety_counts_different_pairs_of_words():
    chance = random.Random(2)
    texts = ["", "one", "one one", "a b a b a b", *[" ".join(chance.choices("abcdé", k=chance.randint(1, 40))) for _ in range(50)]]
    pairs = [list(zip(w, w[1:], strict=False)) for w in (t.split() for t in texts)]
    assert ngram_quality.varieties(texts) == [(len(set(p)) + 10) / (len(p) + 10) for p in pairs]


def test_unseen_labels_agree(spark):
    """Trained on half of the good documents, the classifier keeps the other half and rejects the bad ones."""
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    unseen = labels.where("quality = 0 or doc_id % 2 = 1")
    docs = spark.read.parquet(f"{data}/documents.parquet").join(labels, "doc_id", "left_semi")
    found = ngram_quality.judge_quality(docs, labels.join(unseen, "doc_id", "left_anti")).join(unseen, "doc_id")
    share = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.05, share


def test_frequent_lines_deplete_documents(spark):
    own = [" ".join(chr(97 + i % 26) * (2 + i // 26) + chr(97 + k % 26) * (1 + k // 26) for k in range(30)) for i in range(40)]
    texts = [t + "\nShare this page 12 times" for t in own] + ["Share this page 7 times\n" + " ".join(f"Share this page {k} times\n" for k in range(9))]
    docs = _docs(spark, texts).selectExpr("doc_id", "text", "'h' source")
    rows = line_rules.judge_documents(docs).collect()
    assert {r.doc_id for r in rows if not r.kept} == {40}


def test_frequent_lines_count_on_large_hosts(spark):
    chance = random.Random(5)
    own, notices = ([" ".join("".join(chance.choices("abcdefgh", k=12)) for _ in range(k)) for _ in range(n)] for n, k in ((200, 30), (3, 10)))
    notice = "\n".join(notices)
    texts = [f"{t}\n{notice}" if i < 9 else t for i, t in enumerate(own)] + [f"{notice}\nnothing else"]
    docs = _docs(spark, texts).selectExpr("doc_id", "text", "'h' source")
    rows = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    assert {i for i, r in rows.items() if not r.kept} == {200} and rows[0].share_left == 0.5 and rows[9].share_left == 1


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home {0}</a></nav><div class='ad'>Buy {0}</div>"
            "<article><h1>Title {0}</h1><p>One &amp; <b>t</b>wo {0}.<p>Three<br>four</article><div id=comments>Nice {0}</div><footer>End</footer>")
    rows = [(i, "http://h.example/" + str(i), page.format(i)) for i in range(5)] + [(5, None, None), (6, "http://h.example/6", "plain  text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrapper_induction.extract_pages(pages).collect()}
    assert found == {i: f"Title {i} One & two {i}. Three four" for i in range(5)} | {5: "", 6: "plain text"}


@pytest.mark.parametrize("frame", ["<div class='content with-sidebar'>{}</div>", "<div id=page class=has-search><article>{}</article></div>",
                                   "<form id=all><div id=post-{{0}} class=comments-open>{}</div></form>", "<table class=search-layout><tr><td>{}</table>"])
@pytest.mark.parametrize("n", [1, 5])
def test_names_of_frames_drop_no_article(spark, frame, n):
    page = f"<body><nav>Home</nav>{frame.format('<p>Long text {0} of a page, number {0}.</p><div class=share>Send {0}</div>')}<div class=sidebar>See {{0}}</div>"
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", page.format(i)) for i in range(n)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrapper_induction.extract_pages(pages).collect()}
    assert found == {i: f"Long text {i} of a page, number {i}." for i in range(n)}


def test_pages_of_any_depth_and_length(spark):
    page = "<html><body><nav>Menu</nav><div>{}</div><footer>Imprint</footer></body></html>"
    deep = "<b>" * 100_000 + "bold words" + "<nav>Menu</nav>" + " go on" + "</b>" * 50_000
    nested = "<div>" * 2_000 + "inner" + "</div>" * 2_000 + "<p>outer</p>"
    long = "".join(f"<h2>Part {k}</h2><p>Words of part {k}</p>" for k in range(10_000))
    rows = [(k, f"http://a.example/{k}", page.format(body)) for k, body in enumerate([deep, nested, long, long.replace("Words", "Lines")])]
    found = wrapper_induction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[0].startswith("bold words go on") and "Menu" not in texts[0] and texts[1] == "inner outer"
    assert texts[2] == " ".join(f"Part {k} Words of part {k}" for k in range(10_000)) and texts[3] == texts[2].replace("Words", "Lines")


def test_headline_beside_a_long_body_is_kept(spark):
    page = "<body><div class=top>Site</div><div class=page><div class=title><h1>Title {0}</h1></div><div class=text><p>{1}</p></div></div>"
    bodies = [" ".join([f"word{i}"] * 300) for i in range(5)]
    pages = spark.createDataFrame([(i, "http://h.example/", page.format(i, b)) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in wrapper_induction.extract_pages(pages).collect()} == {i: f"Title {i} {b}" for i, b in enumerate(bodies)}
