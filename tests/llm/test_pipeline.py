import subprocess
import sys

import pytest
import tokenizers
from pyspark import cloudpickle

import corpus_pipeline
from staywatch.llm import (
    archive_reader,
    archive_writer,
    count_min,
    decontamination,
    language_id,
    simhash,
    toxicity,
)
from staywatch.llm.corpus import Corpus, load_default_tokenizer
from staywatch.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents, make_edge_case_rows, with_clashing_columns


def run_stages(spark, docs, folder):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_transforms_previous_stage_output(
    spark, corpus_folder, corpus_rows, tokenizer_folder
):
    *stage_dfs, encoded = run_stages(
        spark, Corpus(spark, corpus_folder).read("documents"), corpus_folder
    )
    _, non_toxic, deduplicated, clean, redacted = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs
    )

    labels = corpus_rows("labels", "doc_id", "toxic")
    assert sum((doc_id in non_toxic) == toxic for doc_id, toxic in labels) < 0.02 * len(
        labels
    )
    assert deduplicated.keys() == {
        root for _, _, root in brute_force.find_near_duplicates(list(non_toxic.items()))
    }
    leaks = brute_force.leaks(
        list(deduplicated.items()), corpus_rows("benchmark", "item_id", "text")
    )
    assert (
        clean
        == {doc_id: non_toxic[doc_id] for doc_id, _, hits, _ in leaks if not hits}
        != deduplicated
    )
    assert redacted.keys() == clean.keys() and redacted != clean
    assert all(
        (redacted[doc_id] != text) == bool(brute_force.base_secrets(text))
        for doc_id, text in clean.items()
    )
    assert not any(map(brute_force.base_secrets, redacted.values()))
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()

    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_folder / "word_bpe_49k.json")
    )
    expected = [
        (doc_id, hf_tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in redacted.items()
    ]
    assert_same_rows(encoded.select("doc_id", "token_ids"), expected)
    assert_same_rows(corpus_pipeline.run(spark, corpus_folder), encoded)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_inputs(spark, corpus_folder, rows):
    result = run_stages(
        spark, with_clashing_columns(documents(spark, rows)), corpus_folder
    )[-1]
    expected = [(doc_id, "kept") for doc_id, _ in set(rows) if doc_id not in (101, 102)]
    assert_same_rows(result.select("doc_id", "score"), expected)


def test_executor_code_unpickles_without_package_installed(tokenizer_folder):
    executor_objects = [
        load_default_tokenizer(tokenizer_folder),
        toxicity.ToxicityModel,
        language_id.LanguageModel,
        decontamination.BenchmarkWindows,
        simhash._verify_tiles,
        count_min._merge_range,
        archive_writer._write_partition,
        archive_reader._locate_partition_records,
        archive_reader._read_partition_records,
    ]
    script = "import pickle, sys; sys.modules['staywatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_objects),
        check=True,
        timeout=120,
    )
