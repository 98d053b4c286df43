"""Tests that encoding matches the SentencePiece library and decoding restores the text."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from glyphmeans.llm import jobs
from glyphmeans.llm.corpus import read_corpus
from glyphmeans.llm.pieces import PieceCodec
from tests.llm.made_up import EDGE_CASE_ROWS, make_dataframe, sort_rows, generate_text


@pytest.fixture(scope="module")
def model():
    return Path(jobs.default_piece_model().removeprefix("file:"))


@pytest.fixture(scope="module")
def codec(spark, model):
    return PieceCodec(spark, str(model))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def rows(library):
    """Rows with randomly concatenated pieces, BPE merge ties and out-of-vocabulary characters."""
    rng = random.Random(11)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["".join(rng.choices("aeinst -=*\n𐍈", k=60)) for _ in range(500)]
    texts += [f"{char * count}x" for char in " a-=." for count in range(1, 70)]
    return [
        *enumerate(
            [*texts, "<s> <0x41>", "▁x", "a" * 20_000, generate_text(rng, 200_000)]
        ),
        *EDGE_CASE_ROWS,
    ]


def test_token_ids_match_sentencepiece_and_round_trip(spark, codec, library, rows):
    actual = codec.encode_documents(make_dataframe(spark, rows)).collect()
    expected = [
        (doc_id, library.encode(text or ""), text != "▁x") for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(ids), ids, round_trips) for doc_id, ids, round_trips in expected
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, model, tmp_path):
    # Keep the vocabulary but patch the model type in the trainer spec from BPE to unigram.
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(
        model.read_bytes().replace(
            b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01"
        )
    )
    processor = SentencePieceProcessor(model_file=str(unigram_path))
    rng = random.Random(12)
    texts = [generate_text(rng, 2) + rng.choice(["", "\n", "𐍈"]) for _ in range(300)]
    encoded_df = PieceCodec(spark, str(unigram_path)).encode_documents(
        make_dataframe(spark, list(enumerate(texts)))
    )
    for row in encoded_df.collect():
        # SentencePiece sums scores in single precision, so compute the optimal score here.
        text, best_scores = "▁" + texts[row.doc_id].rstrip("\n𐍈").replace(" ", "▁"), [
            0.0
        ]
        for end in range(1, len(text) + 1):
            pieces = [
                (start, processor.piece_to_id(text[start:end])) for start in range(end)
            ]
            best_scores.append(
                max(
                    best_scores[start] + processor.get_score(piece_id)
                    for start, piece_id in pieces
                    if piece_id
                )
            )
        assert (
            row.round_trip and sum(map(processor.get_score, row.ids)) == best_scores[-1]
        )


def test_encode_and_decode_column_functions_round_trip(spark, codec, library):
    docs_df = make_dataframe(spark, EDGE_CASE_ROWS)
    actual = docs_df.select(
        "text", codec.decode(codec.encode("text")).alias("back")
    ).collect()
    assert [row.back for row in actual] == [row.text or "" for row in actual]
    id_sequences = [
        [1, *library.encode("a text"), 2],
        [3 + 0xE2],
        [0],
        [3 + 0x20, 500],
        [],
    ]
    decoded_df = spark.createDataFrame(
        zip([*id_sequences, None]), "ids array<int>"
    ).select(codec.decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == [
        *map(library.decode, id_sequences),
        "",
    ]


def test_tokenize_job_encodes_every_document(spark, small_dir, library):
    texts = dict(read_corpus(spark, small_dir).select("doc_id", "text").collect())
    actual = {
        row.doc_id: row.ids
        for row in jobs.tokenize_documents(spark, small_dir).collect()
    }
    assert actual == {doc_id: library.encode(text) for doc_id, text in texts.items()}
