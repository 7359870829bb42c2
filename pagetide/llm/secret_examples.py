"""Synthetic training data for bootstrapping the secret scanner without manually labelled findings.

All values are randomly generated. None is, or ever was, a real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from pagetide.llm.secret_candidates import COMMON_WORDS, iter_candidates
from pagetide.runtime.literals import create_local_df
from pagetide.schemas import STRING, schema_of

FINDING_SCHEMA = schema_of(
    value=STRING, before=STRING, after=STRING, path=STRING, is_secret=BooleanType()
)

ALPHANUMERIC = string.ascii_letters + string.digits
HEX_DIGITS = "0123456789abcdef"

SECRET_NAMES = (
    "token api_key secret access_token client_secret auth apiKey SECRET_KEY".split()
)
PASSWORD_NAMES = "password passwd db_password pwd ADMIN_PASSWORD passphrase".split()
BENIGN_NAMES = (
    "commit sha1 sha256 md5 checksum digest etag revision request_id uuid".split()
)
GENERIC_NAMES = "name class host title handler format path date Note email".split()
ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}='{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
)
# Well-known provider API key prefixes.
KEY_PREFIXES = ("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza", "hf_", "npm_")
PUBLIC_KEY_TEMPLATES = (
    "ssh-rsa {}",
    "ssh-ed25519 {}",
    "key: ecdsa-sha2-nistp256 {}",
    "-----BEGIN PUBLIC KEY-----\n{}\n-",
    "-----BEGIN CERTIFICATE-----\n{}\n-",
)
CONFIG_PATHS = (
    ".env",
    "config/production.yml",
    "app/settings.py",
    "deploy/values.yaml",
)
BENIGN_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "README.md",
    "package-lock.json",
)
OTHER_PATHS = ("", "forum", "src/client.js", "blog/2021/notes.html", "paste", "main.go")


def generate_synthetic_findings(
    spark: SparkSession, num_samples: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate approximately ``num_samples`` synthetic candidates, labelled with ``is_secret``."""
    generator = _SyntheticLineGenerator(seed)
    rows = []
    for i in range(num_samples):
        is_secret = i % 5 < 2
        value, line = generator.leak() if is_secret else generator.false_alarm()
        text = generator.choice(" \n").join(
            [generator.prose(), line, generator.prose()]
        )
        if generator.random() < 0.05:
            value, text = value.upper(), text.upper()
        likely_paths = CONFIG_PATHS if is_secret else BENIGN_PATHS
        path = generator.choice(
            2 * (likely_paths + OTHER_PATHS) + CONFIG_PATHS + BENIGN_PATHS
        )
        candidates = (candidate[2:] for candidate in iter_candidates(text))
        rows += [
            (*fields, path, is_secret) for fields in candidates if fields[0] in value
        ]
    return create_local_df(spark, rows, FINDING_SCHEMA)


class _SyntheticLineGenerator(random.Random):
    """Generates synthetic values and lines of text that contain them."""

    def leak(self) -> tuple[str, str]:
        rand = self.random()
        if rand < 0.4:
            return self.assigned(SECRET_NAMES, self.choice([self.digest, self.key])())
        if rand < 0.55:
            return self.assigned(PASSWORD_NAMES, self.password())
        if rand < 0.6:
            passphrase = " ".join(self.word() for _ in range(self.randint(2, 6)))
            return passphrase, f'{self.choice(PASSWORD_NAMES)} = "{passphrase}"'
        value, template = self.choice(
            [
                (self.key(), "{}"),
                (self.key(), "{}"),
                (self.key(), "Authorization: Bearer {}"),
                (self.key(), f"{self.site()}?{self.choice(SECRET_NAMES)}={{}}&page=2"),
                (
                    self.chars(ALPHANUMERIC, 20, 60),
                    "https://hooks.chat.invalid/services/T01/{}",
                ),
                (self.digest(), "the access token is {}"),
                (self.password(), f"postgres://{self.word()}:{{}}@db.invalid/main"),
                (
                    self.chars(ALPHANUMERIC + "+/", 64, 1600),
                    "-----BEGIN PRIVATE KEY-----\n{}\n-",
                ),
            ]
        )
        return value, template.format(value)

    def false_alarm(self) -> tuple[str, str]:
        rand = self.random()
        random_id = self.choice(
            [self.digest(), str(uuid.UUID(int=self.getrandbits(128)))]
        )
        if rand < 0.12:
            return self.assigned(
                BENIGN_NAMES, self.choice([random_id, random_id, self.key()])
            )
        if rand < 0.34:
            return self.assigned(SECRET_NAMES + PASSWORD_NAMES, self.placeholder())
        if rand > 0.93:
            value = self.choice(["AAAA", "MII"]) + self.chars(
                ALPHANUMERIC + "+/", 60, 700
            )
            return value, self.choice(PUBLIC_KEY_TEMPLATES).format(value)
        if rand > 0.77:
            resource_id = self.chars(ALPHANUMERIC + self.choice(["", "-_"]), 11, 44)
            value = self.choice(
                [resource_id, resource_id, random_id, self.identifier()]
            )
            url_template = self.site() + self.choice(
                ["/{}", "/{}", "/d/{}/edit", "?v={}", "?id={}&x=1"]
            )
            return value, self.choice(["{}", "{}", 'href="{}"']).format(
                url_template
            ).format(value)
        value = self.choice(
            [
                random_id,
                self.identifier(),
                self.chars(string.digits, 16, 20),
                "".join(self.word() for _ in range(3)) + self.choice(["", "2", "Item"]),
                f"{self.word()}/{self.randrange(1990, 2040)}/{self.word()}-{self.word()}",
                f"{self.word()}.{self.randrange(99)}@{self.word()}.invalid",
                "-".join(self.chars(string.digits, 2, 4) for _ in range(5)),
            ]
        )
        if rand < 0.5:
            return self.assigned(GENERIC_NAMES, value)
        return value, f"{self.choice(BENIGN_NAMES + [''] * 20)} {value}"

    def assigned(self, names: list[str], value: str) -> tuple[str, str]:
        return value, self.choice(ASSIGNMENT_TEMPLATES).format(
            self.choice(names), value
        )

    def digest(self) -> str:
        length = self.choice([32, 40, 64])
        return self.chars(HEX_DIGITS, length, length)

    def key(self) -> str:
        return self.choice(
            [
                self.choice(KEY_PREFIXES) + self.chars(ALPHANUMERIC, 20, 48),
                "AKIA" + self.chars(string.ascii_uppercase + "234567", 16, 16),
                self.chars(ALPHANUMERIC + self.choice(["", "+/", "-_"]), 20, 64),
                "eyJ"
                + ".".join(self.chars(ALPHANUMERIC + "-_", 20, 60) for _ in range(3)),
            ]
        )

    def password(self) -> str:
        memorable = f"{self.word().title()}{self.word()}{self.randrange(9999)}{self.choice('!#*')}"
        weak = f"{self.word()}{self.choice('nrst')}{self.randrange(self.choice([10, 1000]))}"
        return self.choice([memorable, weak, self.chars(ALPHANUMERIC + "!#$%*", 6, 20)])

    def site(self) -> str:
        return f"{self.choice(['https://', 'http://', 'www.'])}{self.word()}.invalid/{self.word()}"

    def placeholder(self) -> str:
        name = self.choice(SECRET_NAMES + PASSWORD_NAMES)
        return self.choice(
            [
                self.choice(("", *KEY_PREFIXES))
                + self.choice("xX*0") * self.randint(8, 40),
                f"{self.choice(['your', 'my', 'insert', 'dummy'])}_{name}_here",
                f"${{{name.upper()}}}",
                f"{self.choice(['settings', 'process.env', 'self'])}.{name}",
                self.choice(["changeme", "required", "undefined", "[REDACTED]"]),
                self.choice(
                    ["null", "None", "true", "false", "string", "****", "TODO"]
                ),
                self.identifier(),
            ]
        )

    def identifier(self) -> str:
        words = self.choices(COMMON_WORDS, k=self.randint(3, 5))
        base_name = self.choice(
            ["".join(map(str.title, words)), "_".join(words), "-".join(words)]
        )
        return base_name + self.choice(["", "2", "64", "_v1"])

    def prose(self) -> str:
        num_words = self.randint(0, 8)
        return " ".join(
            self.choice([self.word(), self.choice(COMMON_WORDS)])
            for _ in range(num_words)
        )

    def word(self) -> str:
        num_syllables = self.randint(1, 4)
        return "".join(
            self.choice("bdghlmnrst") + self.choice("aeiou")
            for _ in range(num_syllables)
        )

    def chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
