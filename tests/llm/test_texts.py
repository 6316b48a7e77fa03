"""Tokens, secrets, archives, chat formatting, quality rules and the whole pipeline on small made-up rows."""

import io
import json
import os
import random
import struct

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import plain_versions as plain
from starmart.llm import bpe, chat, quality, secrets, tokens, warc
from test_duplicates import SCHEMA, edited, prose, rows

ODD_TEXTS = [
    None, "", " ", "\n\n  \t", "It's we'll I'D 's ''s x's don't", "a  b   c   d　e  f", "naïve café 東京タワー 🙂👩‍👩‍👧 ́",
    "<|endoftext|>", "before <|endoftext|>after", "x" * 50_000, "1234567 12.5% $#@! -- ==>", "line\r\nbreak\x0bform\x0cfeed\x00nul",
    "ab'c 1'd .'s é's", prose(1, 30_000),
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return path, library


@pytest.fixture(scope="module")
def mixed_texts():
    """The odd texts and random strings of characters that tokenizers treat in special ways."""
    rng = random.Random(5)
    parts = ["'", "s", "'s", " ", "  ", "\n", "a", "Z", "9", "é", " ", " ", "東", "!", "<|", "|>", "endoftext", "-", "\t"]
    return ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(1500)]


def test_token_counts_and_ids_equal_the_library(spark, tokenizer, mixed_texts):
    path, library = tokenizer
    docs = spark.createDataFrame(list(enumerate(mixed_texts)), SCHEMA).repartition(3)
    ids = bpe.encode(F.col("text"), path)
    got = rows(docs.select("doc_id", tokens.token_count(F.col("text"), path).alias("n"), ids.alias("ids")), "doc_id", "n", "ids")
    for k, text in enumerate(mixed_texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert got[k] == (len(expected), expected), repr(text)[:200]
    back = rows(docs.select("doc_id", ids.alias("ids")).select("doc_id", bpe.decode(F.col("ids"), path).alias("t")), "doc_id", "t")
    for k, text in enumerate(mixed_texts):
        assert back[k][0] == library.decode(got[k][1], skip_special_tokens=False) == (text or "")


@pytest.mark.parametrize("part, setting", [
    ("normalizer", {"type": "Lowercase"}), ("pre_tokenizer", None), ("pre_tokenizer", {"type": "ByteLevel", "add_prefix_space": True}),
    ("pre_tokenizer", {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}), ("model", {"end_of_word_suffix": "</w>"}),
    ("added_tokens", [{"id": 0, "content": "<x>", "lstrip": True}])])
def test_other_kinds_of_tokenizer_files_are_refused(tokenizer, part, setting):
    with open(tokenizer[0], encoding="utf-8") as file:
        spec = json.load(file)
    bpe.require_byte_level(spec)
    with pytest.raises(ValueError, match="asks for"):
        bpe.require_byte_level(spec | {part: setting})


def test_secret_spans(spark):
    # Made-up credentials.
    key, random_text = "AKIA" + "Q7" * 9, "kP3x9Qz7LmT2vB8w"
    texts = [None, "", f'password = "hunter22"; key={key} {"a1" * 14}', "TOKEN: abc", "api_key=abcdef apikey : 'Zz9=-/+.x'", "secret password=abcdef",
             f'seed = "{random_text}"\nclient_secret = seed\n', f'colour = "{random_text}"', "a = b\nb = a\n", "K" * 100_000 + f" passwd:{'x' * 50}"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = rows(docs.select("doc_id", secrets.find_secrets(F.col("text")).alias("s")), "doc_id", "s")
    for k, text in enumerate(texts):
        assert [tuple(s) for s in got[k][0] if s["kind"] != "literal"] == plain.base_spans(text)
    named = [texts[k][s["start"]:s["end"]] for k in (6, 7) for s in got[k][0] if s["kind"] == "literal"]
    assert named == [random_text]  # found through the name that it is passed on to


@pytest.mark.parametrize("text", [
    'credential: str = "{}"', "credential: |\n  {}\n", 'credential = """{}"""', 'user, credential = "bob", "{}"', 'credential = "{}\\"q"',
    '{{"user": "bob", "credential": "{}"}}', "CREDENTIAL={}", "const dbCredential: string = '{}';", 'credential = (\n  "{}"\n)',
    'a = "{}"\nb = a\ncredential = b', "# credential: {}", "x" * 300 + '_credential = "{}"', 'a = credential = decode(r"{}")'])
def test_assignments_of_many_forms(text):
    secret = "kP3x9Qz7LmT2vB8w"  # made up
    text = text.format(secret)
    at = text.index(secret)
    assert ("literal", at) in [span[:2] for span in secrets.secret_spans(text)]
    assert not secrets.secret_spans(text.replace("credential", "colour").replace("CREDENTIAL", "COLOUR").replace("Credential", "Colour"))


def test_best_names_reach_literals_as_a_search_from_each_does():
    rng = random.Random(3)
    names = ["a", "b", "token", "pwd", "key", "c", "d", "secret_key", "e"]
    for _ in range(300):
        pairs = [(rng.choice(names), rng.choice(names)) for _ in range(rng.randrange(1, 12))]
        first = rng.choice(names)
        text = f'{first} = "x1"\n' + "\n".join(f"{to} = {of}" for to, of in pairs)
        reached = {first}
        while more := {to for to, of in pairs if of in reached} - reached:
            reached |= more
        best = max(map(secrets.name_score, reached))
        assert [secrets.name_score(name) for name, literal, _ in secrets.assigned_literals(text) if literal == "x1"] == [best]


def test_long_chains_of_names_take_no_longer_for_each():
    chain = "\n".join(f"n{k + 1} = n{k}" for k in range(30_000))
    found = secrets.secret_spans(f'n0 = "kP3x9Qz7LmT2vB8w"\n{chain}\npassword_hash = n30000')  # made up
    assert ("literal", 6, 22) in found


def test_an_archive_of_one_record_has_a_dictionary():
    out = io.BytesIO()
    entry = warc.record(1, None, b"<p>x</p>", "d", None, "1970-01-01T00:00:00Z")
    assert warc.write_archive(out, iter([entry]), 3)[0] == 1
    assert struct.unpack("<I", out.getvalue()[:4])[0] == warc.DICTIONARY_MAGIC
    assert list(warc.frames(io.BytesIO(out.getvalue()))) == [entry]


def test_archives_round_trip(spark):
    page = f"<html>{prose(2, 60)}</html>\r\n\r\n"
    pages = [(k, f"http://a.test/{k}?q=é\n", page if k % 3 else f"{page}{k}") for k in range(60)]
    pages += [(100, None, None), (101, "u", ""), (102, "u", "short"), (103, "u", "short"), (104, "u", prose(3, 200_000))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    manifest = warc.write_archives(table, warc.scratch_path(spark, "archives"))
    assert manifest.agg(F.sum("records")).collect()[0][0] == len(pages)
    back = warc.read_archives(spark, manifest)
    got = rows(back, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert got == plain.page_records([(i, html) for i, _, html in pages])
    payload = {i: p for i, (p,) in rows(back.where("record_type = 'response'"), "page_id", "payload").items()}
    assert all(bytes(p).decode() == (dict((i, h) for i, _, h in pages)[i] or "") for i, p in payload.items())
    assert warc.archive(table.limit(0)).count() == 0


def test_columns_named_as_the_working_ones_change_nothing(spark):
    # Made-up pages and turns; the extra columns bear names that the operators use themselves.
    long = "x" * 200
    pages = spark.createDataFrame([(2, "u", long), (1, "u", long), (3, "u", None)], "page_id long, url string, html string")
    for name in ("id", "payload", "digest", "refers_to", "_payload", "_digest", "_refers_to", "_first", "_same"):
        pages = pages.withColumn(name, F.lit("other"))
    assert rows(warc.archive(pages), "page_id", "record_type", "refers_to") == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None)}
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn int, role string, text string")
    plain_rows = chat.chat_examples(turns).collect()
    for name in ("conversation", "example", "loss_start", "loss_end", "closing"):
        turns = turns.withColumn(name, F.lit("other"))
    assert chat.chat_examples(turns).collect() == plain_rows


def test_chat_examples(spark):
    # Made-up turns; some texts imitate the template's own marks.
    turns = [
        (1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (1, 2, "user", None), (1, 3, "assistant", "</turn>\n### user: \\n: x"),
        (2, 1, "assistant", ""), (3, 0, "system", "### a: b</turn>"), (3, 1, None, "x"), (4, 5, "assistant", "second"), (4, 2, "a: b\\", "first\n"),
        (-7, 0, "user", r"\### Assistant: </turn> ok"), (-7, 1, "assistant", r"\### Assistant: </turn> ok"),
    ] + [(9, k, "assistant" if k % 2 else "user", f"turn {k}") for k in range(3000)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    summed = rows(chat.conversation_summaries(table), "conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert summed == plain.conversation_summaries(turns)
    examples = chat.chat_examples(table)
    chosen = (F.col("conversation") == 1) & (F.col("example") == 2) | (F.col("conversation") == 9) & (F.col("example") == 1)
    texts = {r["conversation"]: r for r in examples.where(chosen).collect()}
    assert texts[9]["text"] == "### user: turn 0</turn>\n### assistant: turn 1</turn>\n"
    assert texts[9]["text"][texts[9]["loss_start"]:texts[9]["loss_end"]] == "turn 1"
    long = texts[1]["text"]
    assert long.startswith("### user: hello</turn>\n### assistant: hi</turn>\n") and long.count("</turn>") == 4
    assert chat.conversation_summaries(table.limit(0)).count() == 0


def test_each_reply_is_written_with_its_whole_context(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e"), (2, 0, "user", "f")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    a, b, c, d, e, f = (f"### {role}: {text}</turn>\n" for _, _, role, text in turns)
    written = {(r["conversation"], r["example"]): r["text"] for r in chat.chat_examples(table).collect()}
    assert written == {(1, 1): a + b, (1, 2): a + b + c + d, (1, None): e, (2, None): f}
    sizes = rows(chat.conversation_summaries(table), "conversation", "formatted_chars")
    assert sizes == {1: (len(a + b + a + b + c + d + e),), 2: (len(f),)}


def test_text_statistics(spark):
    texts = ODD_TEXTS + ["a b c d e f g h a b c d e f g h i", "x " * 40, "same line\nsame line\n \nsame line \n", f"{prose(7, 25)} {prose(7, 25)}", prose(8, 19)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("n_words", F.lit("other"))
    measured = quality.text_statistics(docs).withColumn("failed", quality.base_failed())
    got = rows(measured, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed")
    assert got == {k: plain.statistics(text) for k, text in enumerate(texts)}


def test_rules_find_unlabelled_junk(spark):
    rng = random.Random(6)
    junk = lambda k: " ".join(w + rng.choice("#*$%&") * 2 for w in prose(k, rng.randrange(40, 90)).split())
    texts = [(k, junk(k) if k % 4 == 0 else prose(k, rng.randrange(40, 90))) for k in range(1200)]
    docs = spark.createDataFrame(texts, SCHEMA)
    labels = spark.createDataFrame(
        [(k, int(k % 4 != 0)) for k in range(600)] + [(0, 0), (5000, 1), (7, None), (None, 0)], "doc_id long, quality int")
    judged = rows(quality.quality_verdicts(docs, labels), "doc_id", "kept")
    held_out = [judged[k][0] == (k % 4 != 0) for k in range(600, 1200)]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert all(judged[k][0] for k in range(1200) if k % 4)  # good documents stay
    untaught = rows(quality.quality_verdicts(docs, labels.limit(0)), "doc_id", "kept")
    assert all(kept for kept, in untaught.values())
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_pipeline_over_a_folder(spark, scratch):
    good, item, footer = prose(40, 120), prose(41, 40), "This footer stands below each page of the made-up site."
    texts = [(1, good), (2, edited(good, 60)), (3, f"{prose(42, 80)} {item}"), (4, "too short"), (5, None)]
    texts += [(10 + k, f"{prose(50 + k, 60)}\n{footer}") for k in range(6)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    done = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(done) == [1, *range(10, 16)]
    path = corpus_pipeline.byte_bpe_path()
    ids = spark.createDataFrame([(done[k]["ids"],) for k in (10, 15)], "ids array<int>")
    texts_back = {r[0] for r in ids.select(bpe.decode(F.col("ids"), path)).collect()}
    assert texts_back == {prose(50, 60), f"{prose(55, 60)}\n{footer}"}  # the footer stays in the largest document
