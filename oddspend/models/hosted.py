"""A client for hosted models that implement the common `/embeddings` and `/chat/completions` JSON API."""

import json
import os
import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

from oddspend.models.calls import ModelLoader

URL_SETTING = "spark.oddspend.endpoint.url"
KEY_VARIABLE_SETTING = "spark.oddspend.endpoint.keyVariable"

# HTTP status codes that indicate a transient failure.
_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}


@dataclass(frozen=True)
class Endpoint:
    """A model serving endpoint.

    `key_variable` names the environment variable that holds the API key on the executors, so the key itself
    never appears in a query plan. `opener` is a `urlopen`-compatible callable used to send requests.
    """

    url: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0
    attempts: int = 4
    first_pause_seconds: float = 1.0
    opener: Callable = urlopen

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Endpoint":
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise ValueError(f"Set {URL_SETTING} to the address of the hosted models")
        return cls(url, spark.conf.get(KEY_VARIABLE_SETTING, None))

    def embedding_model(self, model_name: str) -> ModelLoader:
        """Return a loader for a model that embeds texts, sending one request per batch."""

        def load_model() -> Callable:
            headers = self._headers()

            def embed(texts: list[str]) -> list:
                response = self._post(
                    "embeddings",
                    json.dumps({"model": model_name, "input": texts}),
                    headers,
                )
                return [
                    item["embedding"]
                    for item in sorted(response["data"], key=lambda item: item["index"])
                ]

            return embed

        return load_model

    def chat_model(self) -> ModelLoader:
        """Return a loader for a model that takes chat request bodies and returns the text of each response."""

        def load_model() -> Callable:
            headers = self._headers()

            def chat(bodies: list[str]) -> list:
                responses = (
                    self._post("chat/completions", body, headers) for body in bodies
                )
                return [
                    response["choices"][0]["message"]["content"]
                    for response in responses
                ]

            return chat

        return load_model

    def _headers(self) -> dict[str, str]:
        """Build the request headers. Called on model load, so a missing API key fails the job fast rather than per row."""
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        return headers

    def _post(
        self, route: str, body: str, headers: dict[str, str], attempt: int = 1
    ) -> dict:
        request = Request(f"{self.url.rstrip('/')}/{route}", body.encode(), headers)
        try:
            with self.opener(request, timeout=self.timeout_seconds) as response:
                return json.load(response)
        except OSError as exc:
            is_non_retryable = (
                isinstance(exc, HTTPError) and exc.code not in _RETRYABLE_STATUS_CODES
            )
            if is_non_retryable or attempt >= self.attempts:
                raise
        time.sleep(
            self.first_pause_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
        )
        return self._post(route, body, headers, attempt + 1)
