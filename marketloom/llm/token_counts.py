"""Count tokens using rank-synchronous BPE merging. No shuffle is needed, and only the vocabulary is broadcast."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from marketloom.llm.byte_pairs import BatchEncoder, Vocabulary, read_vocabulary
from marketloom.llm.corpus import text_or_empty
from marketloom.llm.words import iter_text_chunks


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under the BPE tokenizer in ``tokenizer_file``.

    No BOS or EOS tokens are added, and a special token's string within a text counts as a single token. Null and
    empty texts have 0 tokens. Rows are processed independently, so null and duplicate ids are preserved.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(read_vocabulary(tokenizer_file))
    )

    @arrow_udf("long")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(Vocabulary(*vocabulary_bc.value))
        for texts in batches:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate(
                    [encoder.count(chunk["text"].to_pylist()) for chunk in chunks]
                )
            )

    return docs.withColumn("n_tokens", count_batch_tokens(text_or_empty()))
