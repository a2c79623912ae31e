"""Tokens, quality, benchmark items, pages and archives on small rows that the tests build."""

import hashlib
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from furlong.llm import bpe, quality
from furlong.llm.benchmark_leaks import Search, distance_within, leaks
from furlong.llm.frames import SEPARATOR, Frames, framed
from furlong.llm.main_text import extracted, main_text
from furlong.llm.token_files import read_tokens, write_tokens
from furlong.llm.web_archives import arc_records, converted, read_warc, stored_responses, write_warc
from furlong.session import fresh_path

ODD = [None, "", " \n", "Hello, World! it's 2024", "<|endoftext|> a<|endoftext|>b", "é́ 가각 ß İ 🙂", "x" * 9000, "word and " * 3000, "''s !'s"]


def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(bpe.tokenizer_path())


def test_halved_texts_encode_as_whole_ones(monkeypatch):
    own, whole, rng = bpe.Encoder(bpe.tokenizer_path()), library(), random.Random(8)
    for letters in ("abcde", "thereandingso'st ", "aé́ñ가ß'sİ🙂 ", "!'s't re,.#"):
        for _ in range(60):
            monkeypatch.setattr(bpe, "PIECE", rng.choice([2, 7, 50]))
            text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 300)))
            assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_encoded_texts_match_the_library(spark, monkeypatch):
    monkeypatch.setattr(bpe, "SPREAD", 5000)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)] + [(6, "x" * 9000, 1)], "doc_id long, text string, ids int")
    got, whole = bpe.encoded(docs).collect(), library()
    assert len(got) == len(ODD) + 1
    for r in got:
        ids = whole.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == whole.decode(ids, skip_special_tokens=False)


def test_token_files_give_back_every_document(spark):
    docs = spark.createDataFrame([(7 * i % 11, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    folder, whole, start = fresh_path(spark, "tokens"), library(), 0
    write_tokens(docs, folder)
    got = {r["id"]: r for r in read_tokens(spark, folder).collect()}
    for i, text in sorted((7 * i % 11, t) for i, t in enumerate(ODD)):
        ids = np.frombuffer(got[i]["ids"], "<u4").tolist()
        assert got[i]["start"] == start and ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        start += len(ids)
    assert {r["id"]: r["start"] for r in read_tokens(spark, folder, only=[3, 7]).collect()} == {i: got[i]["start"] for i in (3, 7) if i in got}
    write_tokens(docs.limit(0), folder := fresh_path(spark, "tokens"))
    assert read_tokens(spark, folder).count() == 0


def test_frames_are_plain_zstandard_and_notice_damage():
    contents = [b"one" * 100, b"", b"two"]
    data = b"".join(row + SEPARATOR.encode() for row in framed(contents))
    assert zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read() == b"".join(contents)
    assert [Frames(data)[i] for i in range(3)] == contents
    table = bytearray(data)
    table[-10] ^= 1  # a checksum
    with pytest.raises(ValueError):
        Frames(bytes(table))[2]


def test_quality_is_learnt_and_scores_odd_texts(spark):
    rng = random.Random(4)
    say = lambda: " ".join("".join(rng.choice("aeioutnrs") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 80)))
    spoil = [lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(w for w in t.split()[:6] for _ in range(12)), lambda t: t.replace(" ", " | ")]
    made = [(say(), 1) if i % 2 else (spoil[i // 2 % 3](say()), 0) for i in range(600)]
    net = quality.fit([t for t, _ in made[:400]], [y for _, y in made[:400]], passes=20)
    got = quality.scores(net, pa.array([t for t, _ in made[400:]]))
    assert np.mean((got >= 0.5) == [y for _, y in made[400:]]) > 0.95
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, made[1][0] * 200, "c"), (3, made[0][0], None)], "doc_id long, text string, score string")
    rows = quality.scored(docs, net).collect()
    assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows) and rows[0]["score"] == rows[1]["score"]
    assert quality.passing(docs.filter("doc_id = 3"), net).columns == docs.columns
    assert quality.scored(docs.limit(0), net).count() == 0


def test_edit_distance_matches_a_plain_table():
    rng = random.Random(2)
    for _ in range(500):
        item, region = [[rng.randint(0, 3) for _ in range(rng.randint(1, 12))] for _ in range(2)]
        column, best = list(range(len(item) + 1)), (len(item), 0)
        for end, word in enumerate(region, 1):
            after = [0]
            for i, x in enumerate(item, 1):
                after.append(min(after[-1] + 1, column[i] + 1, column[i - 1] + (x != word)))
            column, best = after, min(best, (after[-1], end))
        assert distance_within(item, region) == best


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(6)
    say = lambda n: [f"w{rng.randint(0, 500)}" for _ in range(n)]
    items = [say(n) for n in (5, 8, 15, 16, 33, 60)]
    texts, held = [None, "", "short one", " ".join(say(5000))], {2: (92, 0)}
    for i, item in enumerate(items):
        for edits in (0, 1, 2) if len(item) > 14 else (0,):
            copy = list(item)
            for k in range(edits):
                copy[len(copy) // 2 + 3 * k] = "changed"
            held[len(texts)] = (i, edits)
            texts.append(" ".join(say(rng.randint(0, 50)) + copy + say(rng.randint(0, 50))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item", F.lit("x"))
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (92, "Short")], "item_id long, text string")
    got = leaks(docs, bench).collect()
    assert {r["doc_id"]: (r["item_id"], r["edits"]) for r in got} == held
    for r in got:
        if r["edits"] == 0 and r["item_id"] < 90:
            assert texts[r["doc_id"]][r["start"]:][:r["length"]] == " ".join(items[r["item_id"]])
    assert leaks(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("size", [8, 20, 64, 300, 1000])
def test_edited_items_are_found_at_every_length(size):
    rng = np.random.default_rng(size)
    say = lambda n: rng.integers(0, 2**63, n).astype(np.uint64)
    items = [say(size) for _ in range(20)]
    search, found = Search(items, 0.2, 0.98), 0
    for turn in range(200):
        text = np.concatenate([say(rng.integers(3, 80)), search._edited(items[turn % 20], rng), say(50)])
        hits = search.find(text, np.array([0, len(text)]))
        assert all(item == turn % 20 and edits <= size // 5 for _, item, edits, _, _ in hits)
        found += len(hits)
    assert found >= 194


def test_main_text_leaves_out_what_surrounds_it(spark):
    # An invented page.
    page = """<html><body><header><h1>Site</h1></header><div id="cookie-notice"><p>We use cookies, many, all the time.</p></div>
    <div class="sidebar"><ul><li><a href=1>one</a><li><a href=2>two</a></ul></div><div class="post"><h2>Title &eacute;</h2><script>var a="<p>no</p>"</script>
    <p>First <b>para</b>graph, with commas, and   more text.<p>Second &lt;one&gt;, long enough.<ul><li>item</ul><div class="ad">Buy</div></div>
    <div id="comments"><p>Nice post, very good, thanks, a lot, for all, of this.</p></div><footer>end</footer>"""
    want = "Title é\n\nFirst paragraph, with commas, and more text.\n\nSecond <one>, long enough.\n\nitem"
    docs = spark.createDataFrame([(1, page, "u"), (2, None, "v"), (3, "", None), (4, "just text", "w"), (5, "<div>" * 5000 + "deep", "x")], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in extracted(docs.drop("text")).collect()} == {1: want, 2: "", 3: "", 4: "just text", 5: "deep"}
    assert main_text("<a href='" * 20_000) is not None


@pytest.mark.parametrize("tag", ["<svg-icon>", "<title-bar>", "<canvas-x a=1>", "<svg/>", '<svg class="i" />', "<math/>"])
def test_text_after_tags_named_like_raw_ones_stays(tag):
    assert main_text(f"<article><p>Before.</p>{tag}<p>After.</p></article>") == "Before.\n\nAfter."
    assert main_text("<article><p>Before.</p><svg a=1><title>no</title></svg><p>After.</p></article>") == "Before.\n\nAfter."


@pytest.mark.parametrize("paragraphs", [1, 3, 10, 60])
def test_an_article_is_kept_whole_whatever_its_length(paragraphs):
    # An invented page.
    body = [f"Paragraph {i}, with commas, and enough words, to count as text of some length, as articles have." for i in range(paragraphs)]
    page = f"""<nav>Menu</nav><article><header><h1>Title</h1></header><div class=body>{"".join(f"<p>{x}</p>" for x in body)}</div>
    <h3>More</h3><ul><li>item</ul><blockquote>Quote.</blockquote><section><p>Short part.</p></section><div class=share>Share</div><p>Short end.</p></article>"""
    assert main_text(page).split("\n\n") == ["Title", *body, "More", "item", "Quote.", "Short part.", "Short end."]


def test_long_attributes_that_hold_markup_are_no_text():
    # Invented pages.
    data = "<p>no</p> &gt; 'x' " * 6000
    page = f'<article><p>Before.</p><img alt="{data}"><div data-x="{data}"><p>After.</p></div></article>'
    assert main_text(page) == "Before.\n\nAfter."
    for part in ("<a href='", '<a "', "<a '\"", "<", "<a <", "<a b='>"):
        begin = time.perf_counter()
        main_text(part * 100_000)
        assert time.perf_counter() - begin < 20
    assert main_text("<p>one <b title='unclosed>two</b> three</p>") == "one two three"


@pytest.mark.parametrize("sources", ["<h2>Sources</h2><ul>{}</ul>", "<section><h3>Sources</h3><ul>{}</ul></section>", "<h2>Sources</h2><div><ol>{}</ol></div>"])
def test_link_lists_stay_under_a_heading_and_menus_go(sources):
    # An invented page.
    links = "".join(f"<li><a href={i}>Source number {i}</a></li>" for i in range(3))
    page = f"""<article><h1>Title</h1><ul><li><a href=a>Home</a><li><a href=b>News</a></ul><p>First paragraph, with commas, and text.</p>
    <p>Second paragraph, with commas, and text.</p><div><a href=c>Next</a> <a href=d>Back</a></div>{sources.format(links)}</article>"""
    assert main_text(page).split("\n\n") == ["Title", "First paragraph, with commas, and text.", "Second paragraph, with commas, and text.",
                                             "Sources", *(f"Source number {i}" for i in range(3))]


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-comments", "with-banner"])
@pytest.mark.parametrize("inside", ["<article>{}</article>", "<main>{}</main>", "<h1>Title</h1>{}", "<div>{}</div>"])
def test_a_wrapper_named_like_an_aside_keeps_its_text(name, inside):
    # Invented pages.
    text = "<p>First paragraph, with commas.</p><p>Second one.</p><div class=sidebar><p>Aside.</p></div><div class=comments><p>Nice.</p></div>"
    page = f'<nav>Menu</nav><div class="{name}"><div class="has-menu">{inside.format(text)}</div></div><div class=ad>Buy</div><footer><p>End.</p></footer>'
    assert main_text(page).removeprefix("Title\n\n") == "First paragraph, with commas.\n\nSecond one."
    longer = f"<article><p>Short text.</p></article><div id=comments>{'<article><p>Nice, very good, thanks, a lot.</p></article>' * 9}</div>"
    assert main_text(longer) == "Short text."


def arc(version, records):
    """An archive of invented records."""
    about = f"{version} 0 Test\nURL\n\n".encode()
    more = b"" if version == 1 else b"200 - - 0 f.arc "
    parts = [b"filedesc://test%d.arc 0.0.0.0 20200101000000 text/plain %d\n" % (version, len(about)) + about]
    return b"".join(parts + [url.encode() + b" 1.2.3.4 20200102030405 text/html " + more + b"%d\n" % len(body) + body + b"\n" for url, body in records])


def test_archives_are_converted_and_read_back(spark):
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    long, short = "é".encode() * 80, b"short\r\n\r\n"
    first = arc(1, [("http://b/", http + long), ("http://c/ d", http + short), ("dns:c", b"c 1.2.3.4")])
    second = arc(2, [("http://a/", http + long), ("http://e/", http + short), ("http://f/", http), ("http://g/", http + long)])
    archives = spark.createDataFrame([(first,), (second,), (None,)], "content binary")
    write_warc(converted(archives, F.col("uri")), folder := fresh_path(spark, "warc"))
    got = {r["uri"]: r for r in read_warc(spark, folder).filter("kind != 'warcinfo'").collect()}
    assert {u: r["kind"] for u, r in got.items()} == {"http://a/": "response", "http://b/": "revisit", "http://g/": "revisit", "http://c/ d": "response",
                                                     "http://e/": "response", "http://f/": "response", "dns:c": "resource"}
    assert got["http://b/"]["refers_to"] == got["http://g/"]["refers_to"] == got["http://a/"]["record_id"]
    assert got["http://a/"]["payload"] == long and got["http://b/"]["bytes"] == len(long) and got["http://b/"]["digest"] == hashlib.sha256(long).hexdigest()
    assert got["http://c/ d"]["date"] == "2020-01-02T03:04:05Z" and got["http://f/"]["bytes"] == 0
    assert converted(archives.limit(0), F.col("uri")).count() == 0


def test_each_warc_record_is_a_gzip_member(spark):
    # An invented archive; the first record is over 16 MB.
    http, bodies = b"HTTP/1.0 200 OK\r\nX-Page-Id: %s\r\n\r\n", [b"x" * (17 << 20), b"one" * 50, b"two", b"one" * 50]
    data = arc(1, [(f"http://{i}/", http % (str(i) if i else "None").encode() + body) for i, body in enumerate(bodies)])
    archives = spark.createDataFrame([(data,)], "content binary")
    write_warc(converted(archives, F.col("uri")), folder := fresh_path(spark, "warc"))
    seen = 0
    for row in spark.read.format("binaryFile").load(folder).filter("length > 0").collect():
        left = bytes(row["content"])
        while left:
            reader = zlib.decompressobj(31)
            record = reader.decompress(left)
            left = reader.unused_data
            if record:
                seen += 1
                head, _, rest = record.partition(b"\r\n\r\n")
                assert head.startswith(b"WARC/1.1\r\n") and len(rest) - 4 == int(head.partition(b"Content-Length: ")[2].split(b"\r\n")[0])
    assert seen == 5
    got = {r["page_id"]: tuple(r)[1:] for r in stored_responses(archives).collect()}
    digest = lambda body: hashlib.sha256(body).hexdigest()
    assert got == {None: (17 << 20, digest(bodies[0]), "response", None), 1: (150, digest(bodies[1]), "response", None),
                   2: (3, digest(b"two"), "response", None), 3: (150, digest(bodies[1]), "revisit", 1)}


def test_broken_header_lines_keep_what_follows():
    data = arc(1, [("http://a/", b"HTTP/1.0 200 OK\r\n\r\nbody")]) + b"http://b/ 1.2.3.4 2020 text/html none\nrest\nof it\n"
    *_, known, last = arc_records(data)
    assert known["payload"] == b"body" and not known["truncated"]
    assert (last["uri"], last["payload"], last["truncated"]) == ("http://b/", b"rest\nof it\n", True)
    assert list(arc_records(data + b"x"))[-1]["payload"] == b"rest\nof it\nx"
