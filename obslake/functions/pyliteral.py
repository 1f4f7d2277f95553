"""Python mappings written as text, as strict JSON.

Tools that saved a response with `str()` left text such as `{'latitude': 4.5, 'elevation': None}`. Only strings and the three
words differ from JSON, so one pass replaces those and the JSON parser judges the rest: whatever is no mapping of texts,
numbers, lists and mappings stays invalid.
"""

from __future__ import annotations

import ast
import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(r"""'(?:[^'\\\n\r]|\\.)*'|"(?:[^"\\\n\r]|\\.)*"|(?<![\w.])[^\W\d]\w*|(?<=[^\s{[,]),(?=\s*[}\]])""", re.DOTALL)
#: JSON takes no comma before a closing bracket.
WORDS = {"None": "null", "True": "true", "False": "false", ",": ""}


def _token(match: re.Match) -> str:
    text = match.group()
    if text[0] not in "'\"":
        return WORDS[text]
    return json.dumps(ast.literal_eval(text) if "\\" in text else text[1:-1])


def to_json(text: str | None) -> str | None:
    """The mapping that `text` writes in Python's notation as a JSON object; null when it is anything else."""
    if text is None:
        return None
    try:
        converted = TOKEN.sub(_token, text).strip(" \t\n\r\f")
        return converted if isinstance(json.loads(converted), dict) else None
    except (KeyError, ValueError, SyntaxError, RecursionError):
        return None


@F.pandas_udf(T.StringType())
def python_to_json(text: pd.Series) -> pd.Series:
    return text.map(to_json)
