"""Synthetic labelled findings for training a secret classifier before real labels are available.

All values are randomly generated. None is a real credential.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FINDING_SCHEMA = "before string, value string, after string, is_secret boolean"

# Well-known access token prefixes, variable names for secret and non-secret values, and placeholder values.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
)
_SECRET_NAMES = "password passwd pwd pass passphrase secret token api_key apikey access_key private_key auth credential"
_NON_SECRET_NAMES = "id uuid commit revision checksum sha256 md5 etag request_id build order version name file path title"
_PLACEHOLDERS = (
    "YOUR_API_KEY_HERE",
    "changeme",
    "xxxxxxxxxxxxxxxx",
    "********",
    "${SECRET}",
    "[REDACTED]",
    "[SECRET]",
)
_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"


class _FindingGenerator(random.Random):
    def run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        num_syllables = self.randint(1, 4)
        syllables = (
            self.run("bcdfghklmnprsstttvw", 0, 2) + self.choice("aeeiou")
            for _ in range(num_syllables)
        )
        return "".join(syllables) + self.run("dnrst", 0, 1)

    def words(self, separator: str) -> str:
        return separator.join(self.word() for _ in range(self.randint(2, 4)))

    def prose(self) -> str:
        punctuation = self.choice(string.punctuation) * self.randint(1, 3)
        separator = self.choice([" ", " ", " ", ", ", ". ", "\n", punctuation + " "])
        text = self.words(separator) + separator + self.words(separator)
        return self.choice(
            [text, text, text, text.upper(), text.title(), text.replace("e", "é"), ""]
        )

    def assignment(self, names: str) -> tuple[str, str]:
        name = self.choice(["", "", self.word() + "_"]) + self.choice(names.split())
        name = self.choice([name, name, name.upper(), name.title(), f'"{name}"'])
        quote = self.choice(['"', "'", ""])
        return name + self.choice(["=", " = ", ": "]) + quote, quote

    def token(self) -> str:
        if self.random() < 0.15:
            return self.choice(["AKIA", "ASIA"]) + self.run(
                string.ascii_uppercase + "234567", 16, 16
            )
        return self.choice(_TOKEN_PREFIXES) + self.run(
            _ALPHANUMERIC + self.choice(["", "-_"]), 20, 60
        )

    def key(self) -> str:
        return self.run(
            self.choice([_HEX, _ALPHANUMERIC, _ALPHANUMERIC + "+/"]), 20, 64
        )

    def password(self) -> str:
        memorable = (
            self.word().title()
            + self.word()
            + self.run(string.digits, 2, 4)
            + self.run("!#$%*", 0, 1)
        )
        return self.choice([memorable, self.run(_ALPHANUMERIC + "!#$%*", 8, 20)])

    def identifier(self) -> str:
        uuid = "-".join(self.run(_HEX, length, length) for length in (8, 4, 4, 4, 12))
        return self.choice(
            [uuid, self.run(_HEX, 7, 64), self.run(string.digits, 6, 20)]
        )

    def number(self) -> str:
        delimited = self.choice(".-/").join(
            self.run(string.digits, 1, 4) for _ in range(self.randint(3, 6))
        )
        return self.choice([delimited, self.run(string.digits, 10, 20)])

    def name(self) -> str:
        words = self.words(" ")
        number = self.run(string.digits, 1, 4)
        joined = words.replace(" ", self.choice(["", "", ".", "-", "_", "/"]))
        numbered = joined + self.choice(["", ".", "..", "-", "/"]) + number
        variants = [
            words.title().replace(" ", ""),
            joined,
            numbered,
            numbered,
            f"{numbered}.html",
            f"//{numbered}",
        ]
        return self.choice([str, str, str, str.upper, str.capitalize])(
            self.choice(variants)
        )

    def secret(self) -> tuple[str, str, str]:
        kind = self.choices(["named", "token", "announced", "url"], [4, 3, 1, 1])[0]
        if kind == "named":
            before, after = self.assignment(_SECRET_NAMES)
            return (
                before,
                self.choice(
                    [self.key, self.key, self.token, self.password, self.password]
                )(),
                after,
            )
        if kind == "token":
            return (
                self.choice(["", "", '"', self.assignment(self.word())[0]]),
                self.token(),
                "",
            )
        if kind == "announced":
            return (
                self.choice(
                    ["Authorization: Bearer ", "Authorization: Basic ", "the key is "]
                ),
                self.key(),
                "",
            )
        return f"{self.word()}://{self.word()}:", self.password(), "@" + self.words(".")

    def harmless(self) -> tuple[str, str, str]:
        kind = self.choices(
            ["named", "id", "plain", "placeholder", "image"], [6, 3, 8, 2, 1]
        )[0]
        if kind == "named":
            before, after = self.assignment(
                self.choice([_NON_SECRET_NAMES, self.word()])
            )
            return (
                before,
                self.choice(
                    [
                        self.identifier,
                        self.identifier,
                        self.number,
                        self.name,
                        self.name,
                    ]
                )(),
                after,
            )
        if kind == "id":
            return (
                self.choice(["", "commit ", "checksum ", "order "]),
                self.identifier(),
                "",
            )
        if kind == "plain":
            return (
                "",
                self.choice([self.number, self.name, self.name])(),
                self.choice(["", "@" + self.words(".")]),
            )
        if kind == "placeholder":
            before, after = self.assignment(_SECRET_NAMES)
            return (
                before,
                self.choice([*_PLACEHOLDERS, "os.environ[", "config." + self.word()]),
                after,
            )
        return "data:image/png;base64,", self.run(_ALPHANUMERIC + "+/", 40, 120), ""

    def finding(self, is_secret: bool) -> dict:
        before, value, after = self.secret() if is_secret else self.harmless()
        before = self.prose() + self.choice("  \n") + before
        after = after + self.choice("  \n") + self.prose()
        return {
            "before": before.lstrip(),
            "value": value,
            "after": after.rstrip(),
            "is_secret": is_secret,
        }


def generate_synthetic_findings(spark: SparkSession, count: int = 14_000) -> DataFrame:
    """Generate ``count`` deterministic findings: half secrets, half non-secrets (ids, digests, names, placeholders)."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["id"].to_pylist()
            yield pa.RecordBatch.from_pylist(
                [_FindingGenerator(seed).finding(seed % 2 == 0) for seed in seeds]
            )

    return spark.range(count).mapInArrow(generate_batches, FINDING_SCHEMA)
