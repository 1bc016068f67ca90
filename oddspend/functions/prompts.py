"""Prompts and request bodies for the LLM judge that reviews product lists."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TEMPLATE = """A power network operator bought the entries below, one a line, from a single supplier.
Pick out those that plainly serve no business purpose there. Such entries are rare, so let doubtful ones pass.
Network equipment, tools, protective gear, office needs and carriage of any kind are always in order.

Reply with one JSON object and nothing else. Quote entries exactly, and give is_outlier as 0 if you pick none:
{{"outliers": ["Snow globe"], "is_outlier": 1, "reason": "An ornament has no use on a network."}}

{products}
"""

# JSON Schema for replies, in the structured output format that chat-completion endpoints expect.
DEFAULT_RESPONSE_FORMAT = json.dumps(
    {
        "type": "json_schema",
        "json_schema": {
            "name": "purchase_verdict",
            "schema": {
                "type": "object",
                "properties": {
                    "outliers": {"type": "array", "items": {"type": "string"}},
                    "is_outlier": {"type": "number", "enum": [0, 1]},
                    "reason": {"type": "string"},
                },
                "required": ["outliers", "reason"],
            },
            "strict": True,
        },
    }
)

_TEMPLATE_TOKEN_PATTERN = re.compile(r"(\{\{|\}\}|\{products\})")


@dataclass(frozen=True)
class JudgeSettings:
    """Configuration for one version of an LLM judge; corresponds to a row of the judge_models table."""

    model_version: str
    model_name: str
    max_tokens: int = 500
    prompt_template: str = DEFAULT_TEMPLATE
    response_format: str = DEFAULT_RESPONSE_FORMAT


def render_prompt(template: str, products: Column | str = "products") -> Column:
    """Render the template, replacing `{products}` with one item per line and unescaping doubled braces.

    The template is split before data is substituted, so product names are never interpreted as template syntax.
    """
    substitutions = {
        "{{": F.lit("{"),
        "}}": F.lit("}"),
        "{products}": F.array_join(products, "\n"),
    }
    parts = [
        substitutions.get(token, F.lit(token))
        for token in _TEMPLATE_TOKEN_PATTERN.split(template)
    ]
    return F.when(F.isnotnull(products), F.concat(*parts))


def build_chat_request(settings: JudgeSettings, prompt: Column) -> Column:
    """Build the single-line JSON body of a chat-completion request. Null if the prompt is null."""
    static_fields = {
        "model": settings.model_name,
        "response_format": json.loads(settings.response_format),
        "max_tokens": settings.max_tokens,
    }
    prefix = json.dumps(static_fields).removesuffix("}") + ', "messages": '
    messages = F.to_json(
        F.array(F.struct(F.lit("user").alias("role"), prompt.alias("content")))
    )
    return F.when(prompt.isNotNull(), F.concat(F.lit(prefix), messages, F.lit("}")))
