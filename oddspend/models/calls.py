"""Run a user-supplied Python model on the executors."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Called once per task to load the model: a function that takes a batch of texts and returns one result per text.
ModelLoader = Callable[[], Callable[[list[str]], Sequence]]


def call_model(
    text: Column | str,
    load_model: ModelLoader,
    result_type: str,
    batch_size: int = 1,
    concurrency: int = 1,
) -> Column:
    """Return a struct column with the model's `result` for each text, or the `error` it raised.

    Failed batches are recursively split in half and retried to isolate the failing rows. Null texts are not sent.
    """
    schema = StructType.fromDDL(f"result {result_type}, error string")
    output_type = to_arrow_type(schema)

    def predict_batch(model: Callable, texts: list[str]) -> list[dict]:
        try:
            results = pa.array(list(model(texts)), output_type.field("result").type)
            if len(results) != len(texts):
                raise ValueError(
                    f"the model gave {len(results)} results for {len(texts)} texts"
                )
            return [
                {"result": result} for result in results.to_numpy(zero_copy_only=False)
            ]
        except Exception as exc:
            if len(texts) == 1:
                return [{"error": f"{type(exc).__name__}: {exc}"}]
        midpoint = len(texts) // 2
        return predict_batch(model, texts[:midpoint]) + predict_batch(
            model, texts[midpoint:]
        )

    @F.arrow_udf(schema)
    def predict_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        with ThreadPoolExecutor(concurrency) as pool:
            for column in columns:
                texts = column.drop_null().to_pylist()
                batches = [
                    texts[start : start + batch_size]
                    for start in range(0, len(texts), batch_size)
                ]
                outputs = chain.from_iterable(
                    pool.map(lambda batch: predict_batch(model, batch), batches)
                )
                valid_mask = column.is_valid().to_pylist()
                yield pa.array(
                    [
                        next(outputs) if is_valid else {"error": "no input"}
                        for is_valid in valid_mask
                    ],
                    output_type,
                )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and duplicate model calls.
    return predict_udf.asNondeterministic()(text)
