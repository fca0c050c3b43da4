"""SimHash groups, repeated passages, packing, toxicity, pieces and chats on small rows, against plain versions."""

import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.chat import CHUNK, INSERT, MERGE, RELABEL, best_path, format_conversations, numbered_turns
from tillroll.llm.packing import load_encoding, pack_documents, plan_bins, token_ids
from tillroll.llm.pieces import PieceEncoder, encode_documents
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.substrings import remove_repeats
from tillroll.llm.toxicity import fit_grammar, score_toxicity

# Made-up texts: random words, passages that repeat, and odd rows.
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdeéß", k=RANDOM.randint(1, 7))) for _ in range(400)]
PASSAGES = [" ".join(RANDOM.choices(WORDS, k=30)) for _ in range(4)]


def _texts() -> list[tuple[int, str | None]]:
    texts = []
    for i in range(60):
        parts = [" ".join(RANDOM.choices(WORDS, k=RANDOM.randint(0, 25))), RANDOM.choice([*PASSAGES, ""])]
        texts.append(RANDOM.choice(["\n", " ", "\t\x0b "]).join(RANDOM.sample(parts, 2)))
    texts += [None, "", "   ", "one", texts[3], texts[3], texts[3] + " more", PASSAGES[0], "x " * 40, "y" * 5000, "A B c D", "a b C d"]
    return list(enumerate(texts, start=100))


@pytest.fixture(scope="module")
def rows():
    return _texts()


def _documents(spark, rows):
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, source string, length int")


def test_repeated_passages_equal_a_direct_search(spark, rows):
    seen: set[tuple[str, ...]] = set()
    expected = {}
    for doc_id, text in rows:
        words = (text or "").split()
        runs = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        covered = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + 13)}
        seen.update(runs)
        expected[doc_id] = (len(words), len(covered), [w for i, w in enumerate(words) if i not in covered])
    found = remove_repeats(_documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text.split()) for r in found} == expected
    assert all(f.source < r.doc_id for r in found for f in r.factors)


def test_repeats_are_found_however_the_rows_are_read(spark):
    # Made-up texts: 16 pairs that share a passage; by chance a text too long to share a slice stands between them or after them.
    passages = [" ".join(f"p{i}w{j}" for j in range(20)) for i in range(16)]
    rows = [(2 * i + k, i, f"{k} {passage} {k}") for i, passage in enumerate(passages) for k in (0, 1)]

    def in_any_order(batches):
        for batch in batches:
            for start in range(0, len(batch), 2):
                long = pa.RecordBatch.from_pydict({"doc_id": [100 + batch["doc_id"][start].as_py()], "text": ["y" * 1_100_000]})
                pair = [batch.slice(start, 1), batch.slice(start + 1, 1)]
                yield from random.SystemRandom().choice([[*pair, long], [pair[0], long, pair[1]]])

    pairs = spark.createDataFrame(rows, "doc_id long, pair int, text string").repartition(16, "pair").sortWithinPartitions("doc_id")
    found = remove_repeats(pairs.select("doc_id", "text").mapInArrow(in_any_order, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in found.where("doc_id < 100").collect()} == {i: 20 * (i % 2) for i in range(32)}


def test_long_words_of_one_pattern_differ(spark):
    # Made-up words: the second swaps the letters of the first, a pattern whose running sums are equal.
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    rest = " ".join("cdefghijklmn")
    rows = [(1, f"{word} {rest}"), (2, f"{word.translate(str.maketrans('ab', 'ba'))} {rest}")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_removed > 0").count() == 0


def test_simhash_groups_equal_all_pairs(spark, rows):
    def fingerprint(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        keys = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if keys and 2 * sum(k >> b & 1 for k in keys) > len(keys))

    codes = {i: fingerprint(t) for i, t in rows}
    group = {i: i for i in codes}
    for _ in codes:
        for a in codes:
            group[a] = min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(_documents(spark, rows)).collect()}
    assert found == {i: (f"{codes[i]:016x}", group[i]) for i in codes}


def test_packing_places_every_token_once(spark, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    found = pack_documents(_documents(spark, rows), capacity=64).toPandas()
    assert found.groupby("doc_id").length.sum().to_dict() == sizes
    found = found.sort_values(["sequence_id", "offset"])
    assert ((found.groupby("sequence_id").length.cumsum() - found.length) == found.offset).all()
    assert found.groupby("sequence_id").length.sum().max() <= 64
    assert found.sequence_id.nunique() <= 1.05 * sum(sizes.values()) / 64 + 1


def test_token_ids_equal_the_tokenizer_file():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    gap = " \n" * 700_000
    texts = ["It's  here,\n\n 12 тест ü€\t", "   ", "a" * 3000, " " * 3000 + "b", "", "end<|endoftext|> <s>", f"a{gap} b{gap}c{gap}"]
    for text in texts:
        assert token_ids(load_encoding(folder), text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_bins_swap_the_smallest_document_for_a_tighter_pair():
    # 6 + 3 leaves 1; 2 + 2 fill the gap of 4 that the 3 leaves.
    assert plan_bins({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_toxicity_finds_held_out_insults(spark):
    # Made-up texts: toxic ones hold invented insults with changing endings.
    texts = []
    for i in range(400):
        words = RANDOM.choices(WORDS, k=40)
        if i % 4 == 0:
            words[5] = "grumbo" + RANDOM.choice(WORDS)
            words[20] = "Snivler!"
        texts.append((i, " ".join(words), int(i % 4 == 0)))
    texts += [(1000, None, 1), (1001, "", 0), (1002, "text", None)]
    labelled = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    grammar = fit_grammar(labelled, labelled.where("doc_id % 5 != 0"))
    found = score_toxicity(labelled, grammar).where("doc_id % 5 = 0 and doc_id < 400").collect()
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in found)
    assert score_toxicity(labelled, grammar).where("doc_id >= 1000 and toxicity between 0 and 0.3").count() == 3
    assert fit_grammar(labelled, labelled.limit(0)).score("anything") < 0.3


def test_pieces_have_the_greatest_total_score():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoder = PieceEncoder(path)
    plain = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}

    def best(text):
        scores, ways = [0.0], [[]]
        for end in range(1, len(text) + 1):
            pieces = [(scores[i] + model.get_score(plain[text[i:end]]), -i) for i in range(end) if text[i:end] in plain]
            score, start = max(pieces)
            scores.append(score)
            ways.append([*ways[-start], plain[text[-start:end]]])
        return ways[-1]

    texts = ["the quick  brown fox", "Straße und élan", " leading and trailing ", "x" * 50, "end. (b), c--d", "f(x);  2 = y1"]
    assert encoder.encode(texts) == [best("▁" + text.replace(" ", "▁")) for text in texts]
    more = [*texts, "", "日本\n語\t🙂"]
    assert [encoder.decode(ids) for ids in encoder.encode(more)] == more


def test_words_are_searched_once_whatever_signs_follow_them():
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder.encode(["word", "a word.", "a word, (word)"])
    assert set(encoder.known) == {"▁a", "▁word", ".", ",", "▁(", "word", ")"}


def test_every_text_survives_encoding(spark, rows):
    found = encode_documents(_documents(spark, rows))
    assert found.where("round_trip").count() == len(rows)


def test_encoding_returns_the_ids_and_the_text_they_spell(spark, rows):
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: (r.ids, r.decoded) for r in encode_documents(_documents(spark, rows)).collect()}
    assert found == {i: (encoder.encode([text or ""])[0], text or "") for i, text in rows}


def test_chats_become_legal_at_the_least_cost(spark):
    # Made-up turns.
    turns = [
        (1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"),
        (2, 0, "assistant", "d"), (2, 1, "user", "e"),
        (3, 0, None, "f"), (3, 1, "bot", None),
        (None, None, "system", "<|im_end|>g"),
        *((4, i, ("user", "assistant")[i % 2], str(i)) for i in range(3000)),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = format_conversations(frame).withColumn("n", F.coalesce("turn", F.lit(-1))).orderBy("conv_id", "n").collect()
    chats: dict[int | None, str] = {}
    for row in found:
        chats[row.conv_id] = chats.get(row.conv_id, "") + row.rendered
    opened, closed = "<|im_start|>", "<|im_end|>\n"
    assert chats[1] == f"{opened}user\na\n\nb{closed}{opened}assistant\nc{closed}"
    assert chats[3] == f"{opened}user\nf{closed}{opened}assistant\n{closed}"
    assert chats[4] == "".join(f"{opened}{('user', 'assistant')[i % 2]}\n{i}{closed}" for i in range(3000))
    for chat in chats.values():
        roles = [part.split("\n")[0] for part in chat.split(opened)[1:]]
        assert roles[roles[0] == "system" :] == ["user", "assistant"] * ((len(roles) - (roles[0] == "system")) // 2)


def test_turns_without_number_or_with_the_same_are_cut_into_small_pieces(spark):
    # Made-up turns: one conversation without turn numbers, one with a single number, and equal rows.
    turns = [(1, None, "user", f"{i:04}") for i in range(3000)] + [(2, 7, "user", f"{i:04}") for i in range(3000)] + [(None, None, None, None)] * 3000
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    numbered = numbered_turns(frame)
    assert numbered.groupBy("chunk").count().agg(F.max("count")).first()[0] <= CHUNK
    assert [r.position for r in numbered.orderBy("position").collect()] == list(range(1, 9001))
    found = format_conversations(frame)
    assert found.count() == 9000
    paths = best_path(["user"] * 3000, "start")
    least = min(paths["user"][0] + INSERT, paths["assistant"][0])
    for conv_id in (1, 2):
        rows = sorted(found.where(F.col("conv_id") == conv_id).collect(), key=lambda r: re.search(r"\d{4}", r.rendered)[0])
        chat = "".join(r.rendered for r in rows)
        assert re.findall(r"\d{4}", chat) == [f"{i:04}" for i in range(3000)]
        roles = re.findall(r"<\|im_start\|>(\w+)", chat)
        assert roles == ["user", "assistant"] * (len(roles) // 2)
        costs = [RELABEL * (r.role != "user") + {"merge": MERGE, "insert": INSERT}.get(r.action, 0) for r in rows]
        assert sum(costs) + INSERT * (rows[-1].role == "user") == least


def test_empty_tables_give_empty_results(spark, rows):
    none = _documents(spark, rows).limit(0)
    for operator in (near_duplicates, remove_repeats, pack_documents, encode_documents):
        assert operator(none).count() == 0


@pytest.mark.parametrize("space", ["\u00a0", "\u3000", " ", "\n"])
def test_very_long_white_space_of_any_kind_gives_the_same_ids(space):
    folder = os.environ["TOKENIZER_DIR"]
    text = "a b" + space * 2_000_000 + "c " + space * 200_000
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert token_ids(load_encoding(folder), text) == plain.encode(text, add_special_tokens=False).ids
