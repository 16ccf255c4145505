"""Corpus operators on small made-up texts, against plain computations of the same results."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from finstat.llm import (embedding_dedup, exact_dedup, html_text, mixing, near_dedup, packing, personal_data, revisits,
                         toxicity, url_filter)
from finstat.llm.common import join_groups
from finstat.llm.shingles import ConsistentSampler, HeldTexts, ShingleWeights, text_shingles, weighted_jaccard

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, order int"


def texts(spark, rows):
    """Documents with columns whose names the operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 1) for i, t, s in rows], SCHEMA)


def words(seed, n=80):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, " ".join(words(i)), f"s{i % 3}") for i in range(20)]
    near = words(3)
    near[40] = "changed"
    rows += [(100, " ".join(near), "s0"), (101, rows[5][1], "s1"), (102, rows[5][1], None), (102, rows[5][1], None),
             (103, None, "s0"), (104, "", "s1"), (None, "a b", "s2"), (105, "long " * 50_000, "s2")]
    return rows


def test_exact_copies_match_a_plain_grouping(spark, corpus):
    got = exact_dedup.find_copies(texts(spark, corpus), counters=3).collect()
    groups = {}
    for i, text, _ in corpus:
        groups.setdefault(text or "", []).append(i)
    assert len(got) == len(corpus) and sum(r.kept for r in got) == len(groups)
    for row in got:
        ids = next(g for g in groups.values() if row.doc_id in g)
        assert (row.keep_id, row.group_size) == (max(ids, key=lambda i: -1 if i is None else i), len(ids))
    kept = exact_dedup.drop_copies(texts(spark, corpus), counters=3)
    assert kept.columns == texts(spark, []).columns and kept.count() == len(groups)
    assert exact_dedup.find_copies(texts(spark, [])).count() == 0


def test_misra_gries_keeps_frequent_values():
    rng, kept, values = random.Random(1), {}, []
    for _ in range(30):
        batch = rng.choices(["hot", "warm"] + [f"v{rng.random()}" for _ in range(50)], [20, 10] + [1] * 50, k=200)
        values += batch
        kept = exact_dedup.merge_counts(kept, {v: batch.count(v) for v in batch}, 9)
        assert len(kept) <= 9
    for value in ("hot", "warm"):
        assert values.count(value) - len(values) / 10 <= kept.get(value, 0) <= values.count(value)


def test_near_copies_match_brute_force(spark, corpus):
    got = {(r.doc_id, r.group_id) for r in near_dedup.find_near_copies(texts(spark, corpus)).collect()}
    assert {(100, 3), (3, 3), (101, 5), (102, 5), (5, 5), (103, 103), (104, 103), (4, 4)} <= got
    kept = near_dedup.drop_near_copies(texts(spark, corpus))
    assert kept.columns == texts(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [*range(20), 103, 105]
    assert near_dedup.find_near_copies(texts(spark, [])).count() == 0


def test_consistent_samples_estimate_weighted_similarity():
    sampler = ConsistentSampler(400)
    a, b = words(1, 200), words(1, 200)
    b[::25] = ["other"] * len(b[::25])
    common = np.sort(next(text_shingles(pa.array([" ".join(a[:60])])))[0])
    weights = ShingleWeights(common, np.full(len(common), 0.5))
    sides = []
    for side in (a, b):
        shingles, times = next(text_shingles(pa.array([" ".join(side)])))
        sides.append((shingles, weights.weigh(shingles, times)))
    same = np.mean(sampler.sample(*sides[0]) == sampler.sample(*sides[1]))
    assert abs(same - weighted_jaccard(*sides)) < 0.1


def test_held_texts_compare_like_pairs():
    texts = [*text_shingles(pa.array([" ".join(words(i, 60) + words(9, 40 * i)) for i in range(5)] + ["", None]))]
    held = HeldTexts(texts)
    for text in texts:
        assert held.similarities(text) == pytest.approx([weighted_jaccard(text, other) for other in texts])


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = texts(spark, rows + [(9000, None, "a")])
    sized = docs.select("source", mixing.shuffle_key().alias("key"), mixing.text_size().alias("size"))
    plan = {r.source: r for r in mixing.mixing_plan(sized).collect()}
    mixed = mixing.mix_documents(docs)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(mixing.F.sum(mixing.text_size()).alias("n")).collect()}
    sizes = {s: sum(t.count("word") for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    assert {s: r.source_size for s, r in plan.items()} == sizes
    assert sum(r.target for r in plan.values()) == pytest.approx(sum(sizes.values()))
    for source, row in plan.items():
        assert row.target <= 3 * sizes[source] + 1e-6
        assert taken[source] == pytest.approx(row.target, abs=80)
    assert mixing.mix_documents(texts(spark, [])).count() == 0


def test_packing_round_trip(spark, corpus):
    path = packing.vocabulary_path()
    rows = packing.pack_documents(texts(spark, corpus), path, group_pieces=10).collect()
    lengths = {}
    for r in rows:
        lengths.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in lengths.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    tokenizer = packing.WordTokens(path).tokenizer
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in corpus)
    assert sum(r.length for r in rows) == total
    odd = ["a\x1cb", "Σς́ x y", "don't  stop.", "<|endoftext|> a", None]
    for text, ids in zip(odd, packing.WordTokens(path).documents(odd)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_local_search_empties_a_sequence():
    lengths = np.array([6, 4, 5, 5, 3, 7])
    place = packing.empty_sequences(lengths, np.array([0, 1, 1, 2, 2, 3]), 10)
    assert len(set(place)) == 3 and np.bincount(place, lengths).max() <= 10


def test_local_search_goes_on_after_a_sequence_that_stays():
    lengths = np.array([1, 1, 5, 6, 5])
    place = packing.empty_sequences(lengths, np.array([0, 0, 0, 1, 2]), 10)
    assert len(set(place)) == 2 and np.bincount(place, lengths).max() <= 10


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = [*base, *(base[:20] + rng.normal(0, 0.15, (20, 8))), base[0] * 3, base[0] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8)]
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=7).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    like = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(like.astype(float), 64) > 0
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id) == (like[i].sum() - 1, reach[i].argmax())
    assert all(got[i].n_links == 0 and got[i].kept for i in (90, 91, 92))


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [])]
    got = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [
        (1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6)]


def test_personal_data_beside_the_patterns():
    # Made-up numbers and addresses.
    found = personal_data.find_spans(["ring (212) 555-0199 or a.b@mail.example.com. In 2013 it was 12.5%", None, "5 " * 4000],
                                     personal_data.trained_field())
    assert found == [[("email", 23, 43, True), ("phone", 5, 19, False)], [], []]


def test_main_text_without_marks():
    page = ("<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul><div>" + "Some long text here. " * 8
            + "</div><div>Short &amp; kept.</div><div>" + "More text. " * 12 + "</div><div class='comments'>" + "Well! " * 40
            + "</div><footer>Bye</footer>")
    lines = html_text.main_text(page).split("\n")
    assert len(lines) == 3 and lines[1] == "Short & kept."
    assert html_text.main_text("<![x y]><article>a <![ b><b>c</b></article><![").startswith("a c")
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


def test_main_text_after_omitted_end_tags():
    text = "Some long text here. " * 8
    for rows in ("<table>" + "<tr><td>a<td>b" * 100 + "</table>", "<dl>" + "<dt>a<dd>b" * 100 + "</dl>",
                 "<section>" * 100 + "a"):
        assert html_text.main_text(f"<aside>{rows}</aside><div>{text}</div>") == text.strip()
    reader = html_text.PageLines()
    reader.feed("<table>" + "<tr><td>a<td><p>b" * 100)
    assert [tag for tag, _ in reader.open] == ["table", "tr", "td", "p"]
    assert html_text.main_text(f"<b>x<aside>{text}</b>{text}</aside><div>{text}</div>").endswith(text.strip())
    assert html_text.main_text(f"<b><aside>x</b>{text}</aside>") == ""


def test_main_text_beside_marked_teasers():
    text = "Some long text here. " * 8
    teasers = "<article><h2><a href=/b>Another story of this week</a></h2></article>" * 5
    assert html_text.main_text(f"{teasers}<div>{text}</div><div>Short.</div>").split("\n")[-2:] == [text.strip(), "Short."]
    assert "Another" not in html_text.main_text(f"{teasers}<div>{text}</div>")
    assert html_text.main_text("<div>x</div><article><p>Short.</article>") == "Short."


def test_main_text_in_elements_around_the_page():
    text = "Some long text here. " * 8
    body = f"<nav>Home</nav><div>{text}</div><div class='site-footer'>{'All rights reserved. ' * 5}</div>"
    for start, end in (("<form>", "</form>"), ("<div class='layout has-sidebar'>", "</div>"), ("<div id=no-comments>", "</div>"),
                       ("<form><div class=widget>", "</div></form>")):
        assert html_text.main_text(f"{start}{body}{end}<footer>Bye</footer>") == text.strip()
    assert html_text.main_text(f"<aside><main><p>{text}</main></aside>") == text.strip()
    assert html_text.main_text(f"<div>{text * 6}</div><aside><article>{text}</article></aside>") == (text * 6).strip()


def test_toxicity_generalises_to_misspellings():
    rng = random.Random(5)
    clean = [" ".join(words(i, 60)) for i in range(200)]
    toxic = [" ".join(w if rng.random() > 0.1 else rng.choice(["horribleperson", "awfulcreature"]) for w in words(i, 60))
             for i in range(200, 300)]
    model = toxicity.train(clean + toxic, [0] * 200 + [1] * 100, steps=150)
    scores = model.scores([" ".join(words(999, 60)), " ".join(words(998, 50)) + " horriblepersonn awfullcreature" * 3, None])
    assert scores[0] < 0.5 < scores[1] and scores[2] < 0.5


def test_toxicity_learns_rare_insults_from_few_texts():
    # Made-up insults, two in each long toxic text.
    rng, made = random.Random(8), []
    for i in range(300):
        text = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(300)]
        for _ in range(2 * (i % 6 == 0)):
            text.insert(rng.randrange(300), rng.choice(["blockheaded", "nincompoop", "pigsnout"]))
        made.append(" ".join(text))
    label = [int(i % 6 == 0) for i in range(300)]
    found = toxicity.train(made[:240], label[:240]).scores(made[240:]) >= 0.5
    assert np.mean(found == np.array(label[240:], bool)) > 0.95


def test_urls_follow_the_list_and_its_templates(spark):
    rules = (("block", "bad.example/"), ("allow", "bad.example/ok/"), ("block", "mixed.example/ads/old"))
    urls = ["http://A.bad.example/x?y", "https://bad.example/ok/1", "http://notbad.example/x", "no url", None]
    urls += [f"http://mixed.example/ads/old{i}" for i in range(40)] + ["http://mixed.example/ads/new"]
    urls += [f"http://mixed.example/news/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i].verdict for i in range(5)] == ["block", "allow", "allow", "allow", "allow"]
    assert (got[0].host, got[0].path, got[0].rule, got[3].host) == ("a.bad.example", "/x", "bad.example/", "")
    assert (got[45].rule, got[45].verdict, got[46].verdict) == (None, "block", "allow")


def test_rare_clean_sections_are_not_blocked_with_their_siblings(spark):
    shares = {"hot": {"en": 180, "de": 8, "fr": 6, "es": 6}, "even": {"a": 60, "de": 60, "fr": 1, "es": 2},
              "small": {"en": 4, "de": 4, "fr": 2}}
    urls = [f"http://{host}.example/{section}/{i}" for host, sections in shares.items()
            for section, n in sections.items() for i in range(n)]
    rules = [("block", f"{host}.example/de/") for host in shares]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(got) == len(urls)
    assert {r.path.split("/")[1] for r in got if r.verdict == "block"} == {"de"}


def test_urls_part_at_any_depth(spark):
    start = "http://deep.example/a/b/c/d/e/f/g"
    urls = [f"{start}/{section}/{i}" for section in ("ads", "news") for i in range(30)] + [f"{start}/ads/x/{'y/' * 50}"]
    rules = [("block", f"deep.example/a/b/c/d/e/f/g/ads/{i}") for i in range(10)]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(30))


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://A.example:80/x#f", 1, "response", {"ETag": '"a"', "Content-Length": "9", "Age": "1"}),
            (2, "http://a.example/x", 5, "response", {"ETag": '"b"'}),
            (3, "http://a.example/x", 3, "revisit", {"etag": 'W/"a"', "age": "7", "content-length": "0"}),
            (4, "http://a.example/x", 9000, "revisit", {"etag": '"a"'}), (5, "http://a.example/x", 0, "revisit", None),
            (6, "http://a.example/x", 9000, "revisit", None), (7, None, None, "revisit", None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, at long, kind string, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(
        captures.withColumn("captured_at", mixing.F.timestamp_seconds("at"))).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in got.items()} == {
        3: (1, "resolved"), 4: (2, "changed"), 5: (None, "missing"), 6: (2, "unverified"), 7: (None, "missing")}
    assert got[3].headers == {"etag": 'W/"a"', "age": "7", "content-length": "9"}


def test_pipeline_stages_keep_columns(spark, data_dir):
    folder = str(data_dir / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_groups_are_joined_once_whatever_their_size(spark):
    rows = [(k, i) for k, n in (("hot", 300), ("warm", 20), ("rare", 1), (None, 5), ("alone", 2)) for i in range(n)]
    groups = [("hot", 300, 1), ("warm", 20, 2), ("rare", 1, 3), ("empty", 0, 4)]
    found = join_groups(spark.createDataFrame(rows, "k string, i int"), spark.createDataFrame(groups, "k string, n long, v int"),
                        ["k"], "n", share=0.05)
    values = {k: v for k, _, v in groups}
    assert sorted((r.k, r.i, r.v) for r in found.collect()) == sorted((k, i, values[k]) for k, i in rows if k in values)


def test_near_copies_in_crowded_buckets(spark, monkeypatch):
    """Four families of texts share each beginning, so they meet in buckets without being similar.
    Blocks and parts are tiny, so that buckets span many."""
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    monkeypatch.setattr(near_dedup, "PASSING", 3)
    rows = []
    for family in range(12):
        text = words(family // 4, 140) + words(100 + family, 60)
        for i in range(5):
            changed = text[:]
            changed[150 + 9 * i] = f"changed{i}"
            rows.append((len(rows), " ".join(changed), "s"))
    found = {r.doc_id: r for r in near_dedup.find_near_copies(texts(spark, rows)).collect()}
    weights = near_dedup.common_shingles(texts(spark, rows))
    weighed = [(s, weights.weigh(s, n)) for s, n in text_shingles(pa.array([t for _, t, _ in rows]))]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if weighted_jaccard(weighed[a], weighed[b]) >= near_dedup.SIMILARITY:
                group = [group[b] if g == group[a] else g for g in group]
    assert 1 < len(set(group)) < len(rows)
    for i, g in enumerate(group):
        assert (found[i].group_id, found[i].group_size) == (group.index(g), group.count(g))
