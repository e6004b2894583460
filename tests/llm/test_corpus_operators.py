"""The corpus operators against plain-Python readings of their rules, on small made-up rows."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundflow.llm import (
    components, decontamination, encoding, html_text, license_scan, mixing, near_duplicates, quality_rules, token_counts,
    token_files, toxicity, warc,
)
from fundflow.llm.encoding import Encoder, tokenizer_path

COLUMNS = "doc_id long, text string, lang string, source string, copies int, key_a string"


def made_up(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["ba", "co", "Du", "fé", "gi", "ho"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, odd ids and empty texts; some columns clash with the operators' own."""
    rng = random.Random(5)
    base = [made_up(rng, rng.choice([3, 12, 60, 200])) for _ in range(40)]
    base += [base[2]] * 5 + [base[3] + " changed"] * 2 + ["the word " * 30, "", " \n\t", None, "x", "x"]
    base.append(made_up(rng, 4000))
    rows = [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "c"][i % 4], 7, "k") for i, t in enumerate(base)]
    return rows + [rows[5], rows[5], (None, base[7], "en", "a", 7, "k"), (3, "another text under a known id", "en", "a", 7, "k")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def words(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()


def test_mix_meets_targets(docs, rows):
    plan = mixing.plan_mix(docs).collect()
    assert Counter((r.doc_id, r.size) for r in plan) == Counter((r[0], len(words(r[1]))) for r in rows)
    taken, largest = Counter(), Counter()
    for r in plan:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    for source, target in {(r.source, r.target) for r in plan}:
        assert abs(taken[source] - target) <= 1.5 * largest[source]
    assert math.isclose(sum({r.source: r.target for r in plan}.values()), 1.5 * sum(r.size for r in plan), rel_tol=1e-9)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := words(r[1])) else frozenset() for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), ids[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_many_near_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    """A made-up text in 700 versions, each with another word changed, and one version that only links to some."""
    rng = random.Random(8)
    base = made_up(rng, 700).split()
    texts = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(700)] + [" ".join(base[:600]), made_up(rng, 700)]
    compared, search = [], near_duplicates._search
    monkeypatch.setattr(near_duplicates, "_search", lambda sets, percent: (compared.append(sets.count()), search(sets, percent))[1])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {**dict.fromkeys(range(701), 0), 701: 701}
    assert sum(compared) < 2 * len(texts)


def test_slab_search_finds_every_set():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 40, 120)
    sets = [np.unique(np.concatenate([base[rng.random(120) < 0.93], rng.integers(0, 1 << 40, 5)])) for _ in range(60)]
    index = near_duplicates.SlabIndex(sets)
    for query in sets:
        expected = [i for i, s in enumerate(sets)
                    if 100 * len(np.intersect1d(query, s)) >= 85 * len(np.union1d(query, s))]
        assert index.search(query, 85).tolist() == expected


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (70, 90), (90, 80), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 70: 70, 80: 70, 90: 70}


def test_contained_windows_are_hit(spark):
    rng = random.Random(3)
    items = [("a", made_up(rng, 30)), ("b", made_up(rng, 4)), ("c", None), ("d", "same " * 20), (None, made_up(rng, 15))]
    cut = " ".join(items[0][1].split()[4:22])
    texts = [f"{made_up(rng, 20)} {cut.upper()} {made_up(rng, 9)}", " ".join(items[0][1].split()[:12]), items[1][1], "same " * 15,
             items[4][1], "", None, made_up(rng, 300) + " " + items[1][1]]
    low = lambda t: __import__("re").findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    for i, text in enumerate(texts):
        tokens, hit, ids = low(text), set(), set()
        for name, item in items:
            item = low(item)
            n = min(13, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(tokens) - n + 1):
                if tuple(tokens[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids.add(name or "")
        assert got[i] == (len(tokens), len(hit), sorted(ids)), i


def test_binomial_probability_is_exact(spark):
    cases = [(0, 5, 0.01), (3, 40, 0.05), (7, 1000, 0.01), (90, 100_000, 0.001)]
    for k, n, p in cases:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p)
                             + (n - i) * math.log1p(-p)) for i in range(k + 1))
        row = spark.createDataFrame([(k, n)], "k long, n long")
        assert math.isclose(row.select(quality_rules.binomial_at_most(row.k, row.n, p)).first()[0], exact, rel_tol=1e-6)


def test_quality_rules_keep_good_and_reject_marked_texts(spark):
    rng = random.Random(9)
    good = [(i, made_up(rng, 50)) for i in range(3000)]
    bad = [(5000 + i, " ".join(f"{w}$$$" for w in made_up(rng, 50).split())) for i in range(20)]
    table = spark.createDataFrame(good + bad + [(9999, None)], "doc_id long, text string").selectExpr("*", "'en' AS lang")
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad[:5]], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(table, labels).collect()}
    assert all(kept[i] for i, _ in good) and not any(kept[i] for i, _ in bad) and not kept[9999]


def test_quality_rules_need_few_labels_in_each_language(spark):
    # Invented texts; the last language has too few labels to bound its losses.
    rng = random.Random(10)
    good = [(1000 * k + i, made_up(rng, 50), lang) for k, (lang, n) in enumerate({"en": 900, "fr": 440, "de": 440, "es": 300}.items())
            for i in range(n)]
    bad = [(9000 + i, " ".join(f"{w}#" for w in made_up(rng, 50).split()), ["en", "fr", "de", "es"][i % 4]) for i in range(20)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], 1) for r in good], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(table, labels).filter("kept").collect()}
    assert kept == {r[0] for r in good} | {r[0] for r in bad if r[2] == "es"}


def test_repeated_passages_and_lines(spark):
    text = "a b c d e f\na b c d e g\na b c d e f\n\n"
    row = quality_rules.text_metrics(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.n_words, row.n_dup_lines, row.n_lines) == (18, 1, 3)
    tokens = text.split()
    seen = Counter(tuple(tokens[i:i + 5]) for i in range(14))
    assert row.n_repeat_words == len({j for i in range(14) if seen[tuple(tokens[i:i + 5])] > 1 for j in range(i, i + 5)})


def test_segments_are_the_maximal_ones():
    def best(scores, a, b):
        spans = [(sum(scores[i:j + 1]), i, j) for i in range(a, b) for j in range(i, b)]
        top = max(spans, key=lambda s: s[0], default=(0,))
        if top[0] <= 0:
            return []
        return best(scores, a, top[1]) + [top[1:]] + best(scores, top[2] + 1, b)

    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-1, -1, -1, 1.37, 2.11, 3.77]) for _ in range(rng.randrange(14))]
        found = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], -1)
        assert [s[:2] for s in found] == best(scores, 0, len(scores))


def test_toxicity_on_unseen_texts(spark):
    # Invented insults among invented words.
    rng = random.Random(4)
    rows = [(i, made_up(rng, 60) + (f" zorgh{rng.randrange(9)} " + made_up(rng, 5) if i % 5 == 0 else "")) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    scored = toxicity.toxicity(spark.createDataFrame(rows + [(900, None)], "doc_id long, text string"), labels).collect()
    wrong = [r.doc_id for r in scored if 600 <= r.doc_id and (r.score >= 0.5) != (r.doc_id % 5 == 0 and r.doc_id < 900)]
    assert len(wrong) <= 4
    passage = next(r for r in scored if r.doc_id == 700).passages[0]
    assert rows[700][1][passage.start:passage.end].startswith("zorgh")


def test_texts_with_a_common_passage_are_all_learned_from(spark):
    rng = random.Random(8)
    passage = made_up(rng, 40)
    texts = [f"{passage} {made_up(rng, 40)}" for _ in range(12)]
    table = spark.createDataFrame([(t, 0) for t in texts + texts[:5]], "text string, toxic int")
    assert sorted(r.text for r in toxicity.without_near_copies(table).collect()) == sorted(texts)


def test_layout_of_visible_text():
    page = ("<head><title>no</title></head><p>One<p>two <b>bold</b><ul><li>x<li>y</ul><table><tr><th>Name<th>Qty<tr><td>Pie<td>3"
            "</table><div style='display: none'>no</div>a<br>b<ol start=3><li>q</ol><script>no</script>&lt;end")
    assert html_text.render(page) == ("One\n\ntwo bold\n\n- x\n- y\n\nName  Qty\nPie   3\n\na\nb\n\n3. q\n\n<end")
    assert html_text.render(None) == html_text.render("<div hidden>x</div>") == ""
    assert "deep" in html_text.render("<div>" * 5000 + "deep") and "deep" in html_text.render("<ul><li>" * 2000 + "deep")


def test_cells_stand_in_the_columns_they_span():
    page = ("<table><tr><th colspan=2>Both<th>C<tr><td rowspan=2>tall<td>b1<td>c1<tr><td>b2<td>c2"
            "<tr><td colspan=3>a line as wide as the whole table<tr><td>x<td colspan=0>y<td>z</table>")
    assert html_text.render(page) == ("Both      C\ntall  b1  c1\n      b2  c2\na line as wide as the whole table\nx     y   z")


def test_buttons_and_closed_elements():
    assert html_text.render("<input type=submit value=Send> <input value=Ann> <input type=password value=no>") == "Send Ann"
    assert html_text.render("<dialog>no</dialog><dialog open>yes</dialog>") == "yes"
    assert html_text.render("<details><summary>More</summary>no<p>no</details><details open><summary>S</summary>yes</details>") == "More\nS\nyes"


def test_lists_count_as_told():
    assert html_text.render("<ol reversed><li>a<li>b<li value=7>c<li>d</ol>") == "4. a\n3. b\n7. c\n6. d"
    assert html_text.render("<ol start=-1><li>a<li hidden>no<li>b</ol>") == "-1. a\n0. b"


def test_deep_nesting_keeps_its_layout():
    depth = 1500
    lines = [line for line in html_text.render("<ul><li>a" * depth).split("\n") if line]
    assert len(lines) == depth and lines[2] == "    - a" and lines[-1].endswith(" - a")
    assert html_text.render("<table><tr><td>a<td>" * depth + "<ol><li>x<li>y").endswith("2. y")


def test_content_ends_an_open_head():
    assert html_text.render("<head><title>T</title><p>Text") == "Text"
    assert html_text.render("<html><head>\n<meta charset=utf-8><title>T</title>\nText <b>too</b>") == "Text too"


def test_end_tag_closes_one_element():
    assert html_text.render("<div hidden><div>a</div><div>b</div></div>c") == "c"
    assert html_text.render("<table><tr><td>a<tr><td>b</td></tr></table>") == "a\nb"


def test_formulas_drawings_and_form_fields_are_visible():
    assert html_text.render("<p>Let <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></semantics></math>.") == "Let x=2."
    assert html_text.render("<svg><title>no</title><defs/><defs><text>no</text></defs><text>A</text><text>B</text></svg>c") == "A\nB\nc"
    assert html_text.render("<textarea>a\n  b</textarea>") == "a\n  b"
    assert html_text.render("<p><select><option>no<option selected>yes<option>no</select>") == "yes"
    assert html_text.render("<select><option disabled>no<option>yes<option>no</select>") == "yes"
    assert html_text.render("<select multiple><option>a<option>b</select>") == "a\nb"
    assert html_text.render("<p hidden><select><option>no</select></p>c") == "c"


ODD_TEXTS = ["", " ", " a  b   c ", "a\n  b", "x \n y", "don't\t\t we ", "\n\n", "é 日本 😀", "<|endoftext|> a", "a\x1c b", "it's 5'll we're",
             "½ x½½ 12a b9", "日本語 です。 \u00a0x y\u0301 ", "'s 's''s", "ab\x00 \x7f \x85z", "end.\nNext end, (next)"]


def test_encoder_learns_a_word_once_whatever_mark_follows():
    encoder = Encoder(tokenizer_path())
    # Made-up words.
    text = "so zorvanel (x) zorvanel, zorvanel. plimquat! plimquat's can't. é? 中文; plimquat"
    assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert {"zorvanel", "zorvanel,", "plimquat"} <= set(encoder.later)
    assert not [word for word in encoder.words if "zorvanel" in word]


def test_encoder_equals_whole_text_encoding():
    plain, placed = Encoder(tokenizer_path()), Encoder(tokenizer_path(), offsets=True)
    for text in ODD_TEXTS + [made_up(random.Random(1), 300)]:
        whole = plain.tokenizer.encode(text, add_special_tokens=False)
        assert plain.ids(text).tolist() == whole.ids
        assert placed.starts(text).tolist() == [a + (b - a > 1 and text[a].isspace()) for a, b in whole.offsets]
        assert token_counts.section_tokens(placed, text)[1].sum() == len(whole.ids)


def test_texts_encoded_together_equal_whole_text_encoding(monkeypatch):
    # Few texts at a time, so that some stand alone and some share their pieces.
    monkeypatch.setattr(encoding, "MAX_BYTES", 40)
    encoder = Encoder(tokenizer_path())
    texts = ODD_TEXTS + ["a\u2003 \u3000b", "a\x85 ", " a", "a b a b", made_up(random.Random(2), 300)] + ODD_TEXTS
    expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.all_ids(pa.array(["left out", *texts])[1:])] == expected


def test_texts_encoded_together_look_up_a_shared_piece_once():
    looked_up = Counter()

    class Known(dict):
        def get(self, piece):
            looked_up[piece] += 1
            return super().get(piece)

    encoder = Encoder(tokenizer_path())
    encoder.later = Known()
    assert len(list(encoder.all_ids(pa.array(["so we know what we know", "and we know it"] * 50)))) == 100
    assert looked_up["know"] == looked_up["we"] == 1


def test_token_files_return_every_document(spark, docs, rows):
    files = token_files.write_token_files(docs, tokenizer_path())
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in found) == [(r.doc_id is not None, r.doc_id or 0) for r in found]
    tokenizer = Encoder(tokenizer_path()).tokenizer
    plain = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (doc_id, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())) for doc_id, ids in plain)
    total = 0
    for r in found:
        assert r.start == total
        total += r.n_tokens


def test_one_document_is_read_from_its_own_frame(tmp_path):
    path = tmp_path / "ids.zst"
    writer = token_files.TokenFileWriter(open(path, "wb"), 2)
    for i in range(5):
        writer.add(10 * i, np.arange(i))
    writer.close()
    from fundflow.llm.shared_files import open_file
    with open_file(str(path)) as file:
        assert [a.tolist() for a in token_files.TokenFileReader(file, 2).find(30)] == [[0, 1, 2]]
    data = bytearray(path.read_bytes())
    data[20] ^= 1
    path.write_bytes(data)
    with open_file(str(path)) as file, pytest.raises(Exception):
        token_files.TokenFileReader(file, 2).documents(0, 5)


def test_archives_round_trip_and_lookup(spark):
    pages = [(i, f"http://www.site{i % 7}.example.com/p{i}?q=é#top", f"<p>page {i % 30}</p>") for i in range(100)]
    pages += [(200, None, None), (201, "not a url [", ""), (None, "http://x.example/", "<p>page 1</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    index = warc.write_index(warc.write_archives(table))
    records = warc.read_records(warc.find_captures(index, table.union(table)))
    # Several archives are read by several tasks.
    assert records.select(F.spark_partition_id()).distinct().count() > 1
    found = records.collect()
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    expected = Counter((i, len((h or "").encode()), None if i == largest[h or ""] else largest[h or ""]) for i, _, h in pages)
    assert Counter((r.page_id, r.payload_bytes, r.refers_to) for r in found) == expected
    capture, = warc.lookup(index, "https://site1.example.com/p99?q=é")
    assert capture["page_id"] == 99 and capture["payload"] == b"<p>page 9</p>"
    assert warc.lookup(index, "http://nowhere.example/") == []


def test_licences_are_found_where_they_stand(spark):
    rng = random.Random(6)
    notices = [(name, text) for name, texts in license_scan.NOTICES.items() for text in texts]
    rows = [(i, f"{made_up(rng, rng.randrange(90))} {text} {made_up(rng, 40)}") for i, (_, text) in enumerate(notices)]
    rows += [(100 + i, made_up(rng, 100)) for i in range(30)] + [(200, None), (201, "")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(notices)}


def test_related_licences_are_told_apart(spark):
    gnu = "under the terms of the GNU {} as published by the Free Software Foundation, either version 3 of the License, or later"
    bsd = "{}:\n1. {}\n2. {}\n".format(license_scan.BSD_TERMS, *license_scan.BSD_CLAUSES[:2])
    third = "3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products " \
            "derived from this software without specific prior written permission. "
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    texts = {"GPL-3.0": gnu.format("General Public License"), "AGPL-3.0": gnu.format("Affero General Public License"),
             "LGPL-3.0": gnu.format("Lesser General Public License"), "BSD-2-Clause": bsd + end, "BSD-3-Clause": bsd + third + end}
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == list(enumerate(texts))


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in [
        mixing.mix(empty), near_duplicates.keep_one_of_each(empty), decontamination.remove_contaminated(empty, benchmark),
        quality_rules.keep_good(empty, labels), toxicity.toxicity(empty, labels), license_scan.find_licenses(empty),
        token_counts.count_tokens(empty, tokenizer_path()), html_text.extract_text(pages, "page_id"),
        token_files.read_token_files(token_files.write_token_files(empty, tokenizer_path())),
        warc.read_records(warc.find_captures(warc.write_index(warc.write_archives(pages)), pages)),
    ]:
        assert result.count() == 0
