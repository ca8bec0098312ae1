"""The text operators against plain Python versions, on small rows with odd ones."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tumbleweed.llm import (
    bpe, components, decontaminate, exact_dedup, html_text, line_dedup, near_dedup, passages, pseudonyms,
    secrets, toxicity)
from tumbleweed.llm import words as W

ODD = [None, "", " \n\t ", "one", "One  TWO three", "x" * 3000, "é É ñ b", "a\x0bb\x1cc"]


def docs_of(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string").repartition(3)


def prose(seed, n):
    random.seed(seed)
    return [f"{random.choice('bcdfg')}{random.randrange(4000)}" for _ in range(n)]


def changed(words, n, seed):
    random.seed(seed)
    words = list(words)
    for i in random.sample(range(len(words)), n):
        words[i] = f"new{random.randrange(9999)}"
    return words


def test_words_split_at_white_space_bytes():
    found = W.split_words(pa.array(ODD))
    assert np.diff(found.first).tolist() == [len((t or "").encode().split()) for t in ODD]
    same = W.split_words(pa.array(["The", "tHE", "the"])).hashes
    assert len(set(same.tolist())) == 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("words_per_chunk", [1, 4])
def test_encoding_equals_the_tokenizer(spark, name, words_per_chunk):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    texts = ODD + ["<|endoftext|> it's  12,5!!", " lead and trail ", " ".join(prose(1, 300))] * 2
    for row in bpe.encode(docs_of(spark, texts), path, words_per_chunk).collect():
        want = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.n_tokens == len(want)
        assert row.decoded == plain.decode(want, skip_special_tokens=False)


def test_exact_dedup_keeps_the_largest_id_and_remembers(spark, scratch_dir):
    index = exact_dedup.open_index(spark, f"{scratch_dir}/index", 4)
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (5, "b"), (None, "c")]
    batch = spark.createDataFrame(rows, "doc_id long, text string")
    for _ in range(2):  # running a batch again changes nothing
        found = exact_dedup.dedup_batch(batch, index, 4).collect()
        assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
            (0, 0, 1, True), (1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True),
            (5, 5, 2, False), (5, 5, 2, True)]
    later = exact_dedup.dedup_batch(docs_of(spark, ["a", "new"], 10), index, 4).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in later} == {(10, 2, False), (11, 11, True)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == \
        {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 130)}


def equal_all_pairs(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    want, before = list(range(len(texts))), None
    while want != before:
        before = list(want)
        for i, j in links:
            want[i] = want[j] = min(want[i], want[j])
    found = near_dedup.near_duplicates(docs_of(spark, texts), size=4).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(want))
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found)


def test_near_duplicates_equal_all_pairs(spark):
    texts = list(ODD)
    for base in range(4):
        words = prose(base, 150)
        texts += [" ".join(changed(words, n % 9, 31 * base + n)) for n in range(14)]
        texts += [" ".join(words[:cut]) for cut in (145, 130, 115, 100)]  # linked one to the next
    equal_all_pairs(spark, texts)


def test_near_misses_around_a_large_group(spark):
    words = prose(5, 150)
    equal_all_pairs(spark, [" ".join(changed(words, 1 + n % 7, n)) for n in range(300)])


def test_secrets_equal_regular_expressions(spark):
    # Made-up fragments of credentials, joined at random.
    parts = ["password", "Token", "api_key", "=", ":", " ", '"', "AKIA", "0123456789abcdef", "Z9", "deadbeef00",
             "xyz==", "ABCDEFGHIJ0123", "é", "\n"]
    random.seed(5)
    texts = ODD + ["".join(random.choices(parts, k=random.randint(1, 14))) for _ in range(600)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
    for row in secrets.find_secrets(docs_of(spark, texts)).collect():
        t = texts[row.doc_id] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16]
        assert [(s.start, secrets.BASE_KINDS.index(s.kind), s.end) for s in row.spans] == sorted(want)


def test_main_text_of_pages(spark):
    long = "word " * 40
    pages = {
        "<nav><a>Home</a></nav><article><h1>T &amp; x</h1><p>a  <b>b</b>c<br>d<div class=ad>buy</div><p>Short.":
            "T & x a bc d Short.",
        f"<div><a>x</a></div><div><p>{long}<p>{long}</div><footer>end</footer>": " ".join((long * 2).split()),
        "<main><p title=\"a>b\">one</p><form>f</form><!-- c --><script>s</script>two</main>": "one two",
    }
    rows = spark.createDataFrame([(i, "u", h) for i, h in enumerate([*pages, None, ""])],
                                 "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(rows).collect()}
    assert [found[i] for i in range(5)] == [*pages.values(), "", ""]


def test_toxicity_on_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.toxicity_report(docs, labels).where("held_out").join(labels, "doc_id").collect()
    flagged = [r for r in scored if r.predicted]
    toxic = [r for r in scored if r.toxic]
    assert sum(r.toxic for r in flagged) >= 0.9 * len(flagged)
    assert sum(r.predicted for r in toxic) >= 0.5 * len(toxic)
    assert all(0 <= r.score <= 1 for r in scored)


def test_toxicity_learns_from_every_label(spark):
    # Texts made up for the test; the toxic ones are the last of many in the order of their ids' hashes.
    ids = [r.id for r in spark.range(20_200).orderBy(F.xxhash64("id")).collect()]
    toxic = set(ids[-200:])
    docs = spark.createDataFrame(pa.table({
        "doc_id": ids, "text": ["you blorfing snerk" if i in toxic else "a walk by the sea" for i in ids]}))
    labels = spark.createDataFrame(pa.table({"doc_id": ids, "toxic": [int(i in toxic) for i in ids]}))
    kept = toxicity.without_toxic(docs, labels).select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(ids) - toxic


def test_toxicity_labels_are_never_broadcast(spark, monkeypatch):
    docs = docs_of(spark, ["you blorfing snerk", "a walk by the sea"] * 20)  # made up for the test
    labels = spark.range(40).selectExpr("id doc_id", "int(id % 2 = 0) toxic")
    plans = {}
    monkeypatch.setattr(toxicity, "materialize", lambda df, purpose, real=toxicity.materialize: (
        plans.update({purpose: df._jdf.queryExecution().executedPlan().toString()}), real(df, purpose))[1])
    toxicity.train(docs, labels)
    assert "SortMergeJoin" in plans["labelled"] and "Broadcast" not in plans["labelled"]


def test_digest_index_has_more_buckets_for_more_documents(spark, monkeypatch):
    docs = docs_of(spark, [f"text {i % 300}" for i in range(900)])
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_BUCKET", 10)
    made = []
    monkeypatch.setattr(exact_dedup, "open_index", lambda *args, real=exact_dedup.open_index: (
        made.append(args[2]), real(*args))[1])
    found = exact_dedup.dedup_fresh(docs)
    assert made == [90]
    assert found.filter("kept").count() == 300 and found.filter("group_size = 3").count() == 900


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    texts = ["pay 4111 1111 1111 1111 or 4111111111111111", "4111111111111111", "at 10.1.2.3 on 1999-02-28",
             "call +1 (269) 555-3296 or ab.12@example.com", "1999-02-30 and 4111111111111112 and 300.1.1.1", *ODD]
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(docs_of(spark, texts), "key").collect()}
    card = found[1].text
    assert card != texts[1] and len(card) == 16 and found[0].text.endswith(card)
    digits = [int(c) for c in reversed(card)]
    assert sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"at (\d{1,3}\.){3}\d{1,3} on \d{4}-\d\d-\d\d", found[2].text)
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or [a-z]{2}\.\d\d@example\.com", found[3].text)
    assert [found[i].n_replaced for i in range(5)] == [2, 1, 2, 2, 0]
    assert all(found[i].text == texts[i] for i in range(4, len(texts)))


def test_marked_telephone_numbers_may_have_any_area_code(spark):
    # Made-up telephone numbers.
    texts = ["+1 (017) 555-7713", "(017) 555-7713", "+10175557713", "+1 269 155 3296", "+1 (269) 555-3296",
             "269-555-3296", "017-555-7713"]
    found = [r.text for r in pseudonyms.pseudonymize(docs_of(spark, texts), "key").orderBy("doc_id").collect()]
    assert all(new != old and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", old)
               for new, old in zip(found[:6], texts))
    digits = [re.sub("[^0-9]", "", t)[-10:] for t in found]
    assert digits[0] == digits[1] == digits[2] and digits[4] == digits[5]
    assert found[6] == texts[6]  # nothing marks it as a telephone number
    numbers = spark.range(40_000).select(F.format_string("+1 (%03d) 155-%04d", F.col("id") % 250, "id").alias("n"))
    assert numbers.select(pseudonyms.phone_pseudonym(F.col("n"), "key")).distinct().count() == 40_000


def test_pseudonyms_of_more_formats(spark):
    # Made-up personal data; the account numbers are published examples.
    texts = ["born 03/04/1985,", "born 25.12.1985.", "on 12/25/1985", "March 4, 1985",
             "1985-03-04T10:00:00", "1985-03-04", "+44 20 7946 0958", "+442079460958 2024", "GB82 WEST 1234 5698 7654 32 AND MORE",
             "GB82WEST12345698765432", "DE89370400440532013000"]
    stay = ["31/31/1985", "February 30, 1985", "GB83 WEST 1234 5698 7654 32", "1/03/04/1985", "+44 20 79", "AB12 CDEF"]
    rows = pseudonyms.pseudonymize(docs_of(spark, texts + stay), "key").orderBy("doc_id").collect()
    found = [r.text for r in rows]
    assert found[len(texts):] == stay
    assert [r.n_replaced for r in rows] == [1] * len(texts) + [0] * len(stay)
    for new, old in zip(found, texts):
        assert new != old
        if not old.startswith("March"):
            assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", old)
    assert int(found[1][5:7]) > 12 and int(found[2][6:8]) > 12
    assert dt.datetime.strptime(found[3], "%B %d, %Y").strftime("%Y-%m-%d") == found[5] == found[4][:10]
    assert found[4].endswith("T10:00:00") and found[7].endswith(" 2024")
    assert found[6].replace(" ", "") == found[7][:13] and found[7].startswith("+442")
    assert found[8].replace(" ", "") == found[9] + "ANDMORE"
    for account in found[9:11]:
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_pseudonyms_of_numeric_dates_are_a_permutation(spark):
    days = spark.range(3000).select(F.date_add(F.lit("1980-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    texts = days.select(F.date_format("d", "dd/MM/yyyy").alias("t")).union(
        days.filter("day(d) > 12").select(F.date_format("d", "MM/dd/yyyy")))
    new = texts.select(pseudonyms.numeric_date_pseudonym(F.col("t"), "key").alias("t"))
    assert new.distinct().count() == texts.count()
    assert new.filter(pseudonyms.numeric_date(F.col("t")).isNull()).count() == 0


def test_pseudonyms_of_dates_are_a_permutation(spark):
    days = spark.range(17 * 4297)
    new = pseudonyms.permuted(F.floor(days.id / 4297), days.id % 4297, (17, 4297), "key")
    assert days.select(new.alias("p")).distinct().count() == 17 * 4297


def test_later_copies_of_lines_go(spark):
    long = "this line has more than eight words in it"
    texts = [f"{long}\nfirst\nown one", f"own two\n{long}\nend", "a b c\nd e f\ng h i", "x\na b c\n\nd e f\ng h i\ny",
             "a b c\nz", *ODD]
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs_of(spark, texts)).collect()}
    assert found[0] == texts[0] and found[1] == "own two\nend" and found[2] == texts[2]
    assert found[3] == "x\ny"  # its three repeated lines hold eight words together only
    assert all(found[i] == texts[i] for i in range(4, len(texts)))


def test_cut_lines_equal_all_repeated_runs(spark):
    random.seed(8)
    menu = [" ".join(["abc"[i % 3] + str(i)] * (1 + i % 4)) for i in range(12)]
    lists = []
    for n in range(60):
        a = random.randrange(12)
        lists.append([f"own {n}", *menu[a:a + random.randint(1, 9)], f"end {n}", *random.choices(menu, k=4)])
    first, cut = {}, [set() for _ in lists]
    for n, lines in enumerate(lists):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if len(" ".join(lines[a:b]).split()) >= 8 and first.setdefault(tuple(lines[a:b]), (n, a)) != (n, a):
                    cut[n].update(range(a, b))
    found = line_dedup.dedup_lines(docs_of(spark, ["\n".join(x) for x in lists])).collect()
    assert {r.doc_id: r.text for r in found} == {
        n: "\n".join(x for i, x in enumerate(lines) if i not in cut[n]) for n, lines in enumerate(lists)}
    assert sum(r.lines_cut for r in found) == sum(map(len, cut))


def test_shared_passages_cover_all_repeats(spark):
    shared, other = prose(50, 70), prose(51, 30)
    lists = [prose(60, 80) + other, prose(61, 90) + shared[:40] + prose(62, 20), prose(63, 33) + shared,
             shared + prose(64, 60), prose(65, 10) + shared + prose(66, 5), other + prose(67, 90)]
    found = passages.repeated_passages(docs_of(spark, [" ".join(x) for x in lists] + ODD)).collect()
    covered = {}
    for r in found:
        a, b = lists[r.doc_id], lists[r.source_id]
        assert a[r.start:r.start + r.n_words] == b[r.source_start:r.source_start + r.n_words]
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.start + r.n_words))
    assert covered == {3: set(range(70)), 4: set(range(10, 80))}


def test_passages_that_a_later_source_shares_further(spark):
    lists = []
    for group in range(40):
        words = prose(300 + group, 72)
        for n, part in enumerate((words[:52] if group % 2 else words[20:], words, words)):
            lists.append(prose(1000 + 10 * group + n, 20) + part + prose(2000 + 10 * group + n, 20))
    seen, want = set(), {}
    for n, words in enumerate(lists):
        runs = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        for i in (i for i, run in enumerate(runs) if run in seen):
            want.setdefault(n, set()).update(range(i, i + 50))
        seen.update(runs)
    covered = {}
    for r in passages.repeated_passages(docs_of(spark, [" ".join(x) for x in lists])).collect():
        assert lists[r.doc_id][r.start:r.start + r.n_words] == \
            lists[r.source_id][r.source_start:r.source_start + r.n_words]
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.start + r.n_words))
    assert covered == want


def test_leaks_are_found_also_when_reworded(spark):
    items = [" ".join(prose(70 + i, 40)) + "." for i in range(3)]
    reworded = " ".join(changed(items[1].split(), 6, 1))
    filler = [" ".join(prose(100 + i, 200)) for i in range(60)]
    texts = [filler[0] + " " + items[0] + " " + filler[1], filler[2] + " " + reworded, *filler[3:], *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = decontaminate.find_leaks(docs_of(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}


def test_words_of_a_single_text_count_among_many_texts(spark):
    items = [" ".join(prose(400 + i, 30)) + "." for i in range(12)]
    common = [" ".join(f"common{i}x{j}" for j in range(20)) for i in range(5)]
    many = spark.range(30_000).select("id", F.element_at(F.lit(common), (F.col("id") % 5 + 1).cast("int")))
    held = spark.createDataFrame([(30_000 + i, " ".join(f"w{i}{w}" for w in items[i].split())) for i in range(12)])
    docs = many.union(held).toDF("doc_id", "text")
    found = decontaminate.find_leaks(docs, held.toDF("item_id", "text")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(30_000 + i, 30_000 + i) for i in range(12)}
    assert min(r.similarity for r in found) > 0.9


def test_partial_matrices_do_not_grow_with_the_number_of_partitions(spark, monkeypatch):
    rows, summed = [], decontaminate.summed

    def counted(parts, *args):
        if len(parts.columns) > 2:
            rows.append(parts.count())
        return summed(parts, *args)

    monkeypatch.setattr(decontaminate, "summed", counted)
    item = " ".join(prose(500, 40)) + "."
    docs = docs_of(spark, [*(" ".join(prose(501 + i, 100)) for i in range(60)), item])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    for partitions in (1, 30):
        found = decontaminate.find_leaks(docs.repartition(partitions), benchmark).collect()
        assert [(r.doc_id, r.item_id) for r in found] == [(60, 1)]
    assert rows[0] == rows[1] > 0


def test_short_reworded_leaks_equal_a_check_of_every_place(spark):
    items = [" ".join(prose(200 + i, 15 + i)) + "." for i in range(24)]
    texts = []
    for n in range(240):
        item = changed(items[n % 24].split(), (15 + n % 24) * (n // 24 % 5) // 10, n)
        other = prose(300 + n, 120)
        texts.append(" ".join(other[:n % 50] + item + other[n % 50:]))
    want = set()
    for n, text in enumerate(texts):
        words = text.lower().split()
        for i, item in enumerate(items):  # one sentence each, so all of an item is its answer
            item = item.lower().split()
            if decontaminate.common_subsequence(item, words) >= 0.6 * len(item):
                want.add((n, i))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(docs_of(spark, texts), benchmark).collect()
    assert len(want) >= 240 and {(r.doc_id, r.item_id) for r in found} == want
