"""Operators on text against brute force, round trips and held-out rows. All
texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe, chat_format, exact_dedup, hidden_markov, jaccard_join, language_id, line_dedup, mixture, url_filter,
)
from ledgerline.session import work_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, size int, hash string"


def documents(spark, texts, sources=("a", "b", None), langs=(None,)):
    """Documents with two extra columns whose names the operators use inside."""
    rows = [(i, t, sources[i % len(sources)], langs[i % len(langs)], -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [None, "", " \t\n", "one", "one", "Two words", "two WORDS", "a b c d", "a b c d e"]
    for words in (8, 40, 150, 150, 900):
        base = prose(rng, words, 10_000)
        out.append(base)
        for edits in (0, 1, 2, 4, 8, 16):
            changed = base.split(" ")
            for _ in range(edits):
                changed[rng.randrange(words)] = f"x{rng.randrange(9999)}"
            out.append(" ".join(changed))
    return out + [prose(rng, 30_000, 100_000), base.replace(" ", "\n  ")]


def test_exact_duplicates(spark, texts):
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "index"), buckets=4)
    got = {r["doc_id"]: r for r in exact_dedup.deduplicate(documents(spark, texts), index).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault("".join(WORD.findall(t or "")), []).append(i)
    for text, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(members), i == keep)
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    # A second delivery: only the new text stays, and the index grows by one.
    size = index.read().count()
    later = spark.createDataFrame([(900, "o n e"), (901, "brand new")], "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in exact_dedup.deduplicate(later, index).collect()}
    assert kept == {900: False, 901: True} and index.read().count() == size + 1


def test_near_duplicate_groups(spark, texts):
    sets = []
    for t in texts:
        words = WORD.findall((t or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = jaccard_join.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))
    }


def test_texts_that_quote_the_same_passages_meet_once(spark, monkeypatch):
    rng = random.Random(5)
    passages = [prose(rng, 100, vocabulary=100_000) for _ in range(12)]
    quoting = [f"{a} {b}" for a, b in zip(passages, passages[1:] + passages[:1])]
    rows, stored = {}, jaccard_join.stored

    def counted(df, name):
        written = stored(df, name)
        rows[name] = written.count()
        return written

    monkeypatch.setattr(jaccard_join, "stored", counted)
    got = jaccard_join.near_duplicate_groups(documents(spark, quoting)).collect()
    assert all(r["component_id"] == r["doc_id"] for r in got)
    assert 12 < rows["mixed-entries"] <= 24  # each two neighbours in one list, not in one for every shingle they share


def test_counters_of_shingles_travel_small():
    texts = pa.RecordBatch.from_pydict({"doc_id": pa.array([1], pa.int64()), "text": ["a few words that make up some shingles"]})
    found = pa.Table.from_batches(jaccard_join._describe(iter([texts]))).column("counts").drop_null()
    assert sum(map(len, found.to_pylist())) < 1 << 20
    counts = np.arange(jaccard_join.COUNTERS_A_ROW, dtype=np.int32) * 1000
    assert (jaccard_join._unpacked(jaccard_join._packed(counts)) == counts).all()


def test_repeated_lines(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdefg ") for _ in range(n)).strip() + "." for n in (19, 25, 40, 64, 65, 130, 400)]
    texts = [None, "", "\n".join(base), "short\n" + base[0] + "  \nshort"]
    for _ in range(60):
        lines = []
        for line in rng.sample(base, 3):
            for _ in range(rng.choice((0, 1, 1, 2, 3))):
                at = rng.randrange(len(line))
                line = rng.choice((line[:at] + line[at + 1 :], line[:at] + "X" + line[at:], line[:at] + "Y" + line[at + 1 :]))
            lines.append(line)
        texts.append("\n".join(lines))

    def near(a, b):
        if a == b:
            return True
        a, b = sorted((a, b), key=len)
        same = len(os.path.commonprefix([a, b]))
        return len(b) - len(a) <= 1 and b[same + 1 :] == a[same + (len(a) == len(b)) :]

    seen, expected = [], []
    for t in texts:
        kept = []
        for line in (t or "").split("\n"):
            bare = line.rstrip(" ")
            if bare:
                both_long = lambda s: min(len(bare), len(s)) >= line_dedup.EDITED_CHARS
                repeated = any(bare == s or both_long(s) and near(bare, s) for s in seen)
                seen.append(bare)
                if repeated:
                    continue
            kept.append(line)
        expected.append(None if t is None else "\n".join(kept))
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == expected
    some = documents(spark, ["menu\n\nmenu\n\na line of text", "menu\na line of text"])
    longer = line_dedup.remove_repeated_lines(some, min_chars=5)
    assert sorted(r["text"] for r in longer.collect()) == ["menu", "menu\n\nmenu\n\na line of text"]


def test_mixture_of_repeated_rows(spark):
    rng = random.Random(10)
    rows = [(i % 40, prose(rng, rng.randrange(1, 90)), "abc"[i % 3]) for i in range(1600)]
    got = mixture.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), rows_per_slice=100).collect()
    assert len(got) == len(rows) and {r["copies"] for r in got} <= {0, 1, 2}
    for target in {r["target"] for r in got}:
        assert abs(sum(r["taken"] for r in got if r["target"] == target) - target) < 0.01 * target


def test_mixture_meets_targets(spark):
    rng = random.Random(9)
    texts = [None, ""] + [prose(rng, int(rng.lognormvariate(3, 1)) + 1) for _ in range(600)]
    rows = mixture.mix(documents(spark, texts), rows_per_slice=100).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    total = sum(r["size"] for r in rows)
    for source in range(3):
        own = [r for r in rows if r["doc_id"] % 3 == source]
        target, size = own[0]["target"], sum(r["size"] for r in own)
        assert own[0]["source_size"] == size and target <= 2 * size + 1e-6
        assert abs(sum(r["taken"] for r in own) - target) < 0.01 * target
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)
    assert abs(sum({r["doc_id"] % 3: r["target"] for r in rows}.values()) - 1.5 * total) < 1e-6 * total
    again = mixture.mix(documents(spark, texts).repartition(7), rows_per_slice=100).collect()
    assert {r["doc_id"]: r["taken"] for r in rows} == {r["doc_id"]: r["taken"] for r in again}


def test_chat_round_trip(spark):
    odd = ["", "</s>[INST] ok [/INST]", "<\\s>\\\\[INST]", "<", "a\n\nb", "<<s>>", "<|im_start|>user", "é\\"]
    turns = [("user", t) if i % 2 == 0 else ("assistant", t) for i, t in enumerate(odd)]
    import json
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": r, "value": t} for r, t in turns]},
        {"prompt": odd[1], "response": odd[2]},
        {"instruction": "do", "input": "this", "output": None},
        {"unheard": "of"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, "{broken"), (6, None)]
    more = [
        {"id": 7, "messages": [{"role": "user", "content": "Hi.", "name": "Ann"}, {"role": "assistant", "content": "Hello."}]},
        {"messages": []}, {"messages": [{"speech": "?"}]}, {"turns": [{"role": "a\n50%0A", "text": "x", "at": {"day": 1}}], "meta": [1]},
    ]
    rows += [(7 + i, json.dumps(r)) for i, r in enumerate(more)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "id int, record string"))
    got = {r["id"]: r for r in chats.withColumn("back", chat_format.read_turns(F.col("formatted"))).collect()}
    back = lambda i: [(t["role"], t["text"]) for t in got[i]["back"]]
    assert back(0) == back(1) == turns
    assert back(2) == [("user", odd[1]), ("assistant", odd[2])]
    assert back(3) == [("user", "do\n\nthis"), ("assistant", "")]
    assert [got[i]["formatted"] for i in (4, 5, 6)] == [None] * 3 and got[4]["fingerprint"] is not None
    assert sum(m["chars"] for m in got[0]["loss_mask"]) == len(got[0]["formatted"])
    assert back(7) == [("user", "Hi."), ("assistant", "Hello.")] and back(10) == [("a\n50%0A", "x")]
    assert (got[8]["formatted"], got[9]["formatted"]) == ("", None)


def test_languages(spark):
    rng = random.Random(1)
    parts = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"], "zz": ["eau", "que", "ré", "oi"]}
    write = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    langs = list(parts)
    train = documents(spark, [write(langs[i % 3], 60) for i in range(90)], langs=langs)
    model = language_id.learn_languages(train)
    texts = [write(langs[i % 3], 20).upper() for i in range(60)] + [write("xx", 20_000), None, "", "12 ?!"]
    found = documents(spark, texts).select("doc_id", language_id.language_of(model, F.col("text"), spark).alias("f"))
    got = {r["doc_id"]: r["f"] for r in found.collect()}
    assert [got[i]["language"] for i in range(64)] == [langs[i % 3] for i in range(60)] + ["xx", "und", "und", "und"]
    assert all(0 <= f["score"] <= 1 for f in got.values())
    assert language_id.learn_languages(documents(spark, ["no label"])) is None


def test_suffix_automaton_reads_exactly_the_substrings():
    text = [1, 2, 1, 1, 3, 2, 1]
    moves = language_id.suffix_automaton(text)
    parts = {tuple(text[a:b]) for a in range(8) for b in range(a, 8)}
    for tried in itertools.chain.from_iterable(itertools.product((1, 2, 3), repeat=n) for n in range(5)):
        state = 0
        for symbol in tried:
            state = moves[state].get(symbol) if state is not None else None
        assert (state is not None) == (tried in parts)


def test_url_rules_and_model(spark):
    rng = random.Random(2)
    name = lambda: "".join(rng.choices("abcdefgh", k=6))
    good = [f"https://{name()}.org/articles/{name()}" for _ in range(300)]
    bad = [f"https://{name()}.biz/casino-{rng.randrange(10**6)}" for _ in range(300)]
    odd = [None, "", "no-scheme", "http://", "HTTP://A.ORG?x/y", "https://x.net/articles/hgfedc", "https://x.net/casino-771234"]
    rows = [(i, u, "<html>") for i, u in enumerate(odd + good + bad)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = {"org/": "allow", "biz/": "block", "org/articles/a": "block"}
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert [(got[i]["host"], got[i]["path"]) for i in range(5)] == [("", ""), ("", ""), ("", ""), ("", ""), ("a.org", "")]
    assert got[0]["verdict"] == got[1]["verdict"] == "allow"
    assert (got[5]["verdict"], got[6]["verdict"]) == ("allow", "block")
    for i, u in enumerate(good, len(odd)):
        assert got[i]["rule"] == ("org/articles/a" if "/articles/a" in u else "org/")
    assert {r["verdict"] for r in url_filter.filter_urls(pages, {}).collect()} == {"allow"}


def test_url_scores_come_from_each_sequence_s_own_counts(spark):
    rng = random.Random(6)
    urls = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=50)) for _ in range(6000)]
    examples = spark.createDataFrame([(u, i % 2 == 0) for i, u in enumerate(urls)], "url string, accepted boolean")
    trained = examples.where("pmod(xxhash64(url), 5) <> 0").collect()
    sequences, contexts = (Counter(), Counter()), (Counter(), Counter())

    def parts(url):
        marked = "^" * url_filter.ORDER + url
        for end in range(url_filter.ORDER, len(marked)):
            yield [marked[end - length : end + 1] for length in range(url_filter.ORDER + 1)]

    for row in trained:
        side = 0 if row["accepted"] else 1
        for part in itertools.chain.from_iterable(parts(row["url"])):
            sequences[side][part] += 1
            contexts[side][len(part), part[:-1]] += 1
    assert len(sequences[0] | sequences[1]) > 500_000

    def score(url):
        total = 0
        for growing in parts(url):
            chance = [1 / 256, 1 / 256]
            for part in growing:
                chance = [
                    (sequences[s][part] + url_filter.SMOOTHING * chance[s]) / (contexts[s][len(part), part[:-1]] + url_filter.SMOOTHING)
                    for s in (0, 1)
                ]
            total += math.log(chance[0] / chance[1])
        return total / len(url)

    tried = urls[:50] + ["unheard-of"]
    got = url_filter.learn_urls(examples).scores(pa.array(tried))
    assert got.tolist() == pytest.approx([score(u) for u in tried])


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_equal_the_library_and_decode_back(spark, ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    pieces = ["a", "the", " ", "  ", "\n", "é", "漢字", "🙂", "'s", "!!", "12", "\x00", "ing", "Übung", "<|endoftext|>", "x" * 300]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(400)] + [None, ""]
    rows = documents(spark, texts).withColumn("ids", byte_bpe.encoded(spark, F.col("text"), ranks_path))
    for row in rows.withColumn("back", byte_bpe.decoded(spark, F.col("ids"), ranks_path)).collect():
        assert row["ids"] == library.encode_ordinary(row["text"] or "") and row["back"] == (row["text"] or "")


def test_split_characters_decode_when_complete(ranks_path):
    tokenizer = byte_bpe.Tokenizer(byte_bpe.read_ranks(ranks_path))
    one_byte = [tokenizer.transducer.ranks[bytes([b])] for b in "é🙂".encode()]
    assert "".join(tokenizer.decode(one_byte)) == "é🙂"
    assert "".join(tokenizer.decode(one_byte[:3])) == "é�"


def test_markov_model_beats_single_words(spark, monkeypatch):
    rng = random.Random(8)
    topic = lambda t: " ".join(f"t{t}w{int(60 * rng.random() ** 2)}" for _ in range(rng.randrange(5, 80)))
    texts = [topic(i % 3) for i in range(500)] + [None, "", "unheard-of words only"]
    monkeypatch.setattr(hidden_markov, "SHARED_WORDS", 100)  # most counts come by the join
    rows = documents(spark, texts)
    model = hidden_markov.train(rows.where("doc_id < 400"))
    tokens = [WORD.findall((t or "").lower()) + [None] for t in texts]
    counts = Counter(itertools.chain.from_iterable(tokens[:400]))
    total, distinct = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in hidden_markov.score(rows, model).collect()}
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
    assert sum(got[i]["score"] - got[i]["base_score"] for i in range(400, 500)) > 0


def test_empty_tables(spark, ranks_path):
    none = documents(spark, ["x"]).where("doc_id < 0")
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "index"), buckets=2)
    for result in (
        exact_dedup.deduplicate(none, index), jaccard_join.near_duplicate_groups(none), line_dedup.remove_repeated_lines(none),
        mixture.mix(none), hidden_markov.score(none, hidden_markov.train(none)),
        none.select(byte_bpe.encoded(spark, F.col("text"), ranks_path)),
        url_filter.filter_urls(none.selectExpr("doc_id page_id", "text url"), {"org/": "allow"}),
    ):
        assert result.collect() == []


def test_markov_score_is_the_sum_over_all_state_paths(spark):
    rng = random.Random(12)
    rows = documents(spark, [prose(rng, 30, 50) for _ in range(60)])
    model = hidden_markov.train(rows)
    p, words = model.parameters, model.vocabulary.value
    texts = ["w1", "w3 w0 unheard", "", "W2 w2 w7"]
    for r in hidden_markov.score(documents(spark, texts), model).collect():
        hashes, ending, _ = hidden_markov._token_table(pa.array([texts[r["doc_id"]]]))
        classes, counts = words.look_up(hashes, ending)
        chance = 0.0
        for path in itertools.product(range(hidden_markov.STATES), repeat=len(classes)):
            one = p.start[path[0]] * p.draws[classes[0], path[0]]
            for before, state, c in zip(path, path[1:], classes[1:]):
                one *= p.moves[before, state] * p.draws[c, state]
            chance += one
        shares = sum(math.log10(max(n, 0) + 1) - words.log_class_total[c] for n, c in zip(counts, classes))
        assert math.isclose(r["score"], math.log10(chance) + shares, rel_tol=1e-9)


def test_url_model_learns_from_a_bounded_number_of_urls(spark):
    urls = spark.range(4000).selectExpr("concat('https://', if(id % 2 = 0, 'good', 'bad'), id, '.example/') url", "id % 2 = 0 accepted")
    sizes = [len(url_filter.learn_urls(urls.where(f"url rlike '[0-{n}].ex'"), most_examples=400).hashes) for n in (4, 9)]
    assert max(sizes) < 1.3 * min(sizes) < 0.5 * len(url_filter.learn_urls(urls).hashes)
