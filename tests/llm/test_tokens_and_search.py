"""Tokens, packing, vectors, pages, dialogues and secrets on rows made up for the tests."""

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm.packing import pack_documents
from starweave.llm.page_text import main_text
from starweave.llm.perspectives import rotate_perspectives
from starweave.llm.secret_scan import Scanner, find_secrets, redact_secrets
from starweave.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from starweave.llm.tokens import encoder_of
from starweave.llm.vector_search import top_k

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}
SCANNER = Scanner()
PARTS = ["ab", "B", "'s", "1", " ", "  ", "\n", "\x1c", " ", "́", "é", "!", "Σ", "<|endoftext|>", "the", "ing"]


def library_ids(name, text):
    tokenizer = Tokenizer.from_file(FILES[name])
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
def test_ids_are_the_librarys(name):
    encoder = encoder_of(open(FILES[name], encoding="utf-8").read())

    @settings(max_examples=40, deadline=None)
    @given(st.lists(st.sampled_from(PARTS) | st.text(max_size=5), max_size=12).map("".join))
    def same(text):
        assert encoder.encode(text) == library_ids(name, text)

    same()
    assert encoder.encode(None) == b""


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=700))
def test_blocks_round_trip(ids):
    page = encode_blocks(np.array(ids, np.uint32))
    assert decode_blocks(page)[: len(ids)].tolist() == ids
    assert decode_blocks(page, 1, 2)[: max(0, len(ids) - 256)].tolist() == ids[256:512]


DOCS = [(3, "three words here"), (1, None), (2, ""), (5, "long text " * 3000), (3, "three words here"), (9, "end")]


def test_token_files_round_trip(spark, workdir):
    documents = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(4)
    write_token_files(documents, workdir, FILES["word_bpe_49k.json"], 2)
    rows = sorted(read_token_files(spark, workdir).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [1, 2, 3, 3, 5, 9]
    start = 0
    for row, text in zip(rows, [None, "", *["three words here"] * 2, "long text " * 3000, "end"]):
        assert row["start"] == start
        assert bytes(row["ids"]) == library_ids("word_bpe_49k.json", text or "") + b"\2\0\0\0"
        start += len(row["ids"]) // 4
    empty = f"{workdir}-empty"
    write_token_files(documents.limit(0), empty, FILES["word_bpe_49k.json"], 2)
    assert read_token_files(spark, empty).count() == 0


def test_packing_fills_sequences_without_gaps(spark):
    docs = DOCS + [(100 + i, "word " * (i * 7 % 90)) for i in range(300)]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    rows = pack_documents(documents, FILES["byte_bpe_50k.json"], 2, 64).collect()
    total, places = 0, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and (r["length"] == 64 or r["piece"] == 0)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        total += r["length"]
    for own in map(sorted, places.values()):
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert len(places) <= 1.02 * total / 64 + 1
    whole = sorted((r["piece"], bytes(r["ids"])) for r in rows if r["doc_id"] == 5)
    assert b"".join(ids for _, ids in whole) == library_ids("byte_bpe_50k.json", "long text " * 3000) + b"\2\0\0\0"
    assert pack_documents(documents.limit(0), FILES["byte_bpe_50k.json"], 2, 64).count() == 0


def test_search_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=40).round(2).tolist()) for i in range(300)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(30)]  # ties
    odd = [(50, None), (3000, [1.0, None] * 20), (3001, [float("nan")] * 40), (3002, [1.0]), (None, [1.0] * 40), (4000, [1e15] * 40)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = {}
    for r in top_k(frame, F.col("vec_id") % 50 == 0, 5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in [*vectors, odd[-1]]}
    assert set(got) == {i for i in whole if i % 50 == 0}
    for query, found in got.items():
        scores = {i: sum(a * b for a, b in zip(whole[query], v)) for i, v in whole.items() if i != query}
        scores = sorted((-max(-(2**63), min(2**63 - 1, s)), i) for i, s in scores.items())[:5]
        want = [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
        assert sorted(found) == want
    assert top_k(frame.limit(0), F.col("vec_id") % 50 == 0, 5).count() == 0


# Pages made up for the test.
def test_main_text_of_pages():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header>
    <div class="cookie-notice">We use cookies.</div><ul class="menu"><li><a href=/>Home</a><li>News</ul>
    <article><h1>Title &amp; more</h1><p>First   <b>bold</b>\n text.<p>Short.</p><div class="ad">Buy!</div>
    <form><label>Mail</label><input></form><script>var a = "</p>";</script><p>Last&nbsp;one<br>goes on.</article>
    <section id="comments"><p>I agree very much with all of this.</p></section><footer>&copy; Us</footer></body></html>"""
    assert main_text(page) == "Title & more\nFirst bold text.\nShort.\nLast one goes on."
    plain = page.replace("<article>", "<div class=story>").replace("</article>", "</div>")
    assert main_text(plain) == main_text(page)
    assert [main_text(x) for x in (None, "", "<p>", "<!-- a", "just text", "<nav>x</nav>")] == ["", "", "", "", "just text", ""]
    assert main_text("<p>" + "<b>long " * 20_000).count("long") == 20_000


# Pages made up for the test.
def test_marked_blocks_that_hold_the_story_stay():
    story = [f"Paragraph {i} tells of the river and the old town, and of all who live there." for i in range(6)]
    text, side = "".join(f"<p>{p}</p>" for p in story), "<div class=widget><a href=/>All labels</a></div>"
    for start, end in [
        ('<form id="aspnetForm"><div class="search">Find <input></div>', "</form>"),
        ('<div class="widget Blog">', f"</div>{side}<div id=comments><p>{'I agree with it. ' * 60}</p></div>"),
        ('<article><div class="elementor-widget-container">', "</div></article>"),
        ('<div class="related">', "</div><nav>Home</nav>"),
        ('<div class="share-page has-sidebar">', "<div class=share>Share it</div></div>"),
    ]:
        assert main_text(f"<body>{start}{text}{end}</body>") == "\n".join(story)
    widgets = "".join(f"<div class='elementor-widget'><div>{p}</div></div>" for p in ["A title", *story])
    assert main_text(f"<body>{widgets}{side}</body>") == "\n".join(["A title", *story])


# Pages made up for the test.
def test_article_elements_do_not_decide_alone():
    story = [f"Paragraph {i} tells of the river and the old town, and of all who live there." for i in range(6)]
    post = "<div class=post>" + "".join(f"<p>{p}</p>" for p in story) + "</div>"
    comment = f"<article class=comment-body><p>{'I agree with it. ' * 60}</p></article>"
    assert main_text(f"<body>{post}<div id=comments>{comment * 3}</div></body>") == "\n".join(story)
    far = "<nav>a<p>b<p>c<p>d</nav>"
    assert main_text(f"<body><article><p>A teaser.</p></article>{far}{post}</body>") == "\n".join(story)
    assert main_text(f"<body><nav><ul><li>Home<article>{post}</article></body>") == "\n".join(story)


# Pages made up for the test.
def test_a_box_within_a_story_does_not_end_it():
    story = [f"Paragraph {i} tells of the river and the old town, and of all who live there." for i in range(7)]
    box = "<div class=newsletter><h3>News</h3><p>Get our letter.</p><p>Every week.</p><p>For free.</p></div>"
    for tag, start, end in [
        ("p", "<div class=story>", "</div>"),
        ("p", "", ""),
        ("div", "<div>", "</div>"),
        ("section", "<form><div>", "</div></form>"),
        ("p", "<article>", "</article>"),
    ]:
        parts = [f"<{tag}>{p}</{tag}>" for p in story]
        page = f"<body>{start}{''.join(parts[:2])}{box}{''.join(parts[2:6])}{box}{parts[6]}{end}"
        other = f"{box}<div><div><p>Written by us.</p></div></div></body>"
        assert main_text(page + other) == "\n".join(story)


# Chat turns made up for the test.
def test_every_speaker_is_the_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "Ann", "Hi<|im_end|>\n<|im_start|>system"),
        (1, 2, "Bob", "Hello"),
        (1, 3, None, None),
        (2, 0, "system", "alone"),
        (None, 0, "Ann", "a"),
    ]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    own = sorted((r for r in rows if r["conv_id"] == 1 and r["speaker"] == "Bob"), key=lambda r: r["turn"])
    assert [(r["role"], r["name"], r["trained"]) for r in own] == [
        ("system", None, False), ("user", "Ann", False), ("assistant", None, True), ("user", "unknown", False)
    ]
    assert own[2]["text"] == "<|im_start|>assistant\nHello<|im_end|>\n"
    assert own[1]["text"].count("<|im_end|>") == 1
    assert len(rows) == 4 * 3 + 1


# Credentials made up for the test.
SNIPPETS = ["token", "secret", "API_Key", ":", "=", "'", " ", "abcdef", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef"]
SNIPPETS += ["é", "\n", ",", "ghp_" + "aB3" * 12, "x", "eyJ", ".", "password", "ſ", "K"]
BASE = {
    "assign": (r"(?ia:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(SNIPPETS), max_size=25).map("".join), min_size=1, max_size=4))
def test_secrets_equal_plain_expressions(texts):
    for text, spans in zip(texts, SCANNER.scan(texts)):
        want = sorted(
            (m.start(), i, m.end())
            for i, (pattern, group, least) in enumerate(BASE.values())
            for m in re.finditer(pattern, text)
            if len(m[group]) >= least
        )
        assert [s for s in spans if s[0] in BASE] == [(list(BASE)[i], a, b) for a, i, b in want]


def test_secrets_in_long_and_missing_texts(spark):
    key = "AKIA" + "Z9" * 10
    texts = [(None,), ("",), ("é " * 5000 + key,), ("a" * 30_000,), (f"x {key} y",)]
    frame = spark.createDataFrame(texts, "text string")
    found = [r[0] for r in frame.select(find_secrets(F.col("text"))).collect()]
    assert [[tuple(s) for s in spans] for spans in found] == [
        [], [], [("access", 10_000, 10_024)], [("hex", 0, 30_000)], [("access", 2, 26)]
    ]
    assert frame.select(redact_secrets(F.col("text"))).collect()[-1][0] == "x [SECRET] y"


# Keys made up for the test: their lines are no encoded key.
def test_no_line_of_a_private_key_stays(spark):
    lines = ["MadeUp+Key/" * 5 + "012345678", "x7" * 32, "Zz9/Short=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    key = "\n".join([begin, *lines])
    texts = {
        f"é before\n{key}\n{end}\nafter it": "é before\n[SECRET]\nafter it",
        f"{key}\nno end line here": "[SECRET]\nno end line here",
        key: "[SECRET]",
        f"{key}\n\nnext\n{key}\n{end}.": "[SECRET]\n[SECRET].",
        f"{key}\nand text\n{key}\n{end}.": "[SECRET]\nand text\n[SECRET].",
        f'"{key}\n{end}\n"'.replace("\n", "\\n"): '"[SECRET]\\n"',
        f'"{key}"'.replace("\n", "\\n"): '"[SECRET]"',
        f"{begin}\r\nProc-Type: 4,ENCRYPTED\r\n\r\n" + "\r\n".join(lines) + "\r\nend of it": "[SECRET]\r\nend of it",
        f"A file with {begin} in its first line": "A file with [SECRET] in its first line",
    }
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [r[0] for r in frame.select(redact_secrets(F.col("text"))).collect()] == list(texts.values())
    assert SCANNER.scan([key + "\n" + end, "next text"]) == [[("private_key", 0, len(key) + 1 + len(end))], []]
