"""Tests comparing the WordPiece automaton with a quadratic greedy reference and the Hugging Face tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from basketcast.llm import queries
from basketcast.llm.token_counts import PieceAutomaton, count_tokens
from basketcast.llm.vocabularies import read_word_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_documents,
    read_rows,
    sorted_rows,
    write_corpus,
)

PIECES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=12)


def greedy_token_count(
    word: str, initial_pieces: set[str], continuations: set[str]
) -> int:
    count = 0
    while word:
        match_ends = [
            end
            for end in range(1, len(word) + 1)
            if word[:end] in (continuations if count else initial_pieces)
        ]
        if not match_ends:
            return 0
        word, count = word[match_ends[-1] :], count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(PIECES, PIECES, st.lists(st.text("abé", max_size=10), max_size=10))
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuations, words
):
    automaton = PieceAutomaton.build(
        [*initial_pieces, *(f"##{piece}" for piece in continuations)]
    )
    words += [
        a + b + c
        for a in initial_pieces
        for b in continuations
        for c in list(continuations)[:3]
    ]
    assert list(map(automaton.count, words)) == [
        greedy_token_count(word, initial_pieces, continuations) for word in words
    ]


def test_counts_match_hugging_face_tokenizer(spark, small_dir, tmp_path):
    vocabulary = [
        "[UNK]",
        *read_word_pieces(resolve_tokenizer_path(queries.WORD_PIECE_FILE)),
    ]
    model = WordPiece(
        {piece: n for n, piece in enumerate(vocabulary)}, max_input_chars_per_word=10**6
    )
    rows = [
        *read_rows(small_dir),
        *(row for row in make_edge_case_documents() if row[1] != "x" * 30_000),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        ids = [token.id for word in words for token in model.tokenize(word.decode())]
        expected.append((doc_id, len(words), len(ids), ids.count(0)))
    assert sorted_rows(
        queries.word_piece_counts(spark, write_corpus(tmp_path, documents=rows))
    ) == sorted_rows(expected)


def test_long_words_are_tokenized_without_truncation(spark, tmp_path):
    (tmp_path / "vocabulary.txt").write_text("a\n##a\n##aaa\n##aaaaab\n")
    documents_df = make_dataframe(spark, [(1, "a" * 3_000_001), (2, "a" * 500 + "c a")])
    counts_df = count_tokens(
        documents_df, read_word_pieces(str(tmp_path / "vocabulary.txt"))
    )
    assert sorted_rows(counts_df) == [(1, 1, 1_000_001, 0), (2, 2, 2, 1)]
