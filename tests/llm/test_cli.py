import numpy as np
from tokenizers import Tokenizer

from panelcast.llm import token_store
from panelcast.llm.cli import main
from tests.llm.corpus import create_pages_df, prose, get_tokenizer_path


def test_cli_converts_pages_to_token_files_and_sequences(spark, tmp_path):
    # The page, phone number and secret are synthetic.
    html = f"<nav><a href=/>Home</a></nav><article><p>{prose(1, 50)} call 202-555-0143</article>"
    create_pages_df(spark, [(7, "https://example.org", html)]).write.parquet(
        f"{tmp_path}/pages"
    )
    (tmp_path / "secret").write_text("test secret")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k")
    for command, source, *options in (
        ("extract", "pages"),
        ("pseudonymize", "extract", "--secret-file", f"{tmp_path}/secret"),
        (
            "tokenize",
            "pseudonymize",
            "--tokenizer",
            tokenizer_path,
            "--end-id",
            "50256",
        ),
        ("pack", "pseudonymize", "--tokenizer", tokenizer_path, "--end-id", "50256"),
    ):
        main([command, f"{tmp_path}/{source}", f"{tmp_path}/{command}", *options])

    token_ids = token_store.read_span(f"{tmp_path}/tokenize", 0, 4096).tolist()
    text = Tokenizer.from_file(tokenizer_path).decode(token_ids)
    assert text[:-12] == f"{prose(1, 50)} call " and text[-12:] != "202-555-0143"
    [sequence] = spark.read.parquet(f"{tmp_path}/pack").collect()
    assert (sequence.doc_ids, np.frombuffer(sequence.ids, "<u4").tolist()) == (
        [7],
        token_ids,
    )
