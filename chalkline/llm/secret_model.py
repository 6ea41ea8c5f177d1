"""Character-level Markov models that distinguish random strings from ordinary identifiers, using only Spark SQL.

Both models give the probability of a character conditioned on the previous one. A token's score is the log-likelihood
ratio of the two, computed by summing entries of a small lookup table.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    initcap,
    left,
    lit,
    position,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    transform,
    upper,
    zeroifnull,
)

from chalkline.llm.frames import bounded_sample, let, uniform, sanitize_text

# State 0 represents both the start of a token and any character outside this alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
N_STATES = len(ALPHABET) + 1

# Common key encodings: base62, base64 (standard and URL-safe), base36, base32 and hexadecimal.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + "234567",
    "0123456789abcdef",
    "0123456789ABCDEF",
)

# Common identifier words, included because a prose corpus may not contain any.
CODE_WORDS = """
abstract access account adapter address allocate analysis application argument array async attribute authentication
background balance base buffer builder button cache calculate callback change check child class client column command
component configuration connection context controller count create current customer database default delete dialog
directory display document download element employee empty encoding error event exception export factory field file
filter find format function generate get global graph group handler header height helper http image implementation
index initialize input instance interface invalid item job json key layout length library line listener load local
manager mapping maximum memory message method minimum model module name network new node number object offset open
option order output package page parameter parser password path payment pointer policy process property provider proxy
public query queue read record register repository request resource response result retry row schedule search security
select service session setting size source state stream string switch symbol system table target test thread timeout
token total transaction type unknown update url user utility validate value version view width window with worker write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Transition log-likelihood ratios (random vs. ordinary) in nats, indexed by ``N_STATES * state + next_state``."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        def sum_log_ratios(table: Column) -> Column:
            return aggregate(
                _transition_indices(token), lit(0.0), lambda acc, i: acc + get(table, i)
            )

        return let(
            split(lit(",".join(map(repr, self.log_ratios))), ",").cast("array<double>"),
            sum_log_ratios,
        )


def _transition_indices(token: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states, lambda state, i: N_STATES * zeroifnull(get(states, i - 1)) + state
        )

    return let(
        transform(split(token, ""), lambda char: position(char, lit(ALPHABET))),
        encode_transitions,
    )


def train_secret_model(samples: DataFrame, smoothing: float = 0.03) -> SecretModel:
    """Fit both Markov chains on ``token`` and ``is_secret``, ignoring rows with a null value or an empty token.

    ``smoothing`` is the fraction of each state's probability mass that is spread uniformly, which bounds the effect of
    a single rare bigram. Unseen states are uniform, so a model trained on no samples scores every token 0.
    """
    valid_samples = samples.filter("token != '' AND is_secret IS NOT NULL")
    transitions = valid_samples.select(
        "is_secret", explode(_transition_indices(col("token"))).alias("step")
    )
    counts = {
        (is_secret, step): n
        for is_secret, step, n in transitions.groupBy("is_secret", "step")
        .count()
        .collect()
    }

    def fit_chain(is_secret: bool) -> list[float]:
        probabilities = []
        for state in range(N_STATES):
            state_counts = [
                counts.get((is_secret, N_STATES * state + next_state), 0)
                for next_state in range(N_STATES)
            ]
            total = sum(state_counts) + 1
            probabilities += [
                (1 - smoothing) * (n + 1 / N_STATES) / total + smoothing / N_STATES
                for n in state_counts
            ]
        return probabilities

    return SecretModel(
        tuple(
            round(math.log(a / b), 4)
            for a, b in zip(fit_chain(True), fit_chain(False), strict=True)
        )
    )


def _random_choice(choices: Column, *seed: Column | str) -> Column:
    return get(choices, floor(uniform(*seed) * size(choices)).cast("int"))


def _random_string(seed: str) -> Column:
    def sample_string(alphabet: Column) -> Column:
        return array_join(
            transform(
                sequence(lit(1), lit(32)), lambda i: _random_choice(alphabet, seed, i)
            ),
            "",
        )

    return let(split(_random_choice(lit(list(KEY_ALPHABETS)), seed), ""), sample_string)


def _random_identifier(first: Column, seed: str) -> Column:
    """Combine ``first`` with up to two code words and an optional number, using a random naming convention."""
    second, third = (
        _random_choice(split(lit(" ".join(CODE_WORDS)), " "), seed, lit(salt))
        for salt in (2, 3)
    )
    number = floor(F.pow(10, 12 * uniform(seed, lit(4)) ** 2)).cast("string")
    styles = array(
        concat(first, initcap(second), initcap(third)),
        concat(initcap(first), initcap(second), initcap(third)),
        concat(first, upper(left(second, lit(3))), initcap(third), number),
        upper(concat_ws("_", first, second, third)),
        concat_ws("_", first, second, third),
        concat_ws("-", first, number, second, third),
        concat_ws("/", first, second, number, third),
        concat_ws("-", number, reverse(number), first),
        concat_ws("_", initcap(first), number),
    )
    return _random_choice(styles, seed, lit(5))


def generate_labelled_samples(
    docs: DataFrame, n_samples: int = 20_000, max_texts: int = 500, text: str = "text"
) -> DataFrame:
    """Generate synthetic ``token`` and ``is_secret`` training rows, for use when no labelled data is available.

    Positives are ``n_samples`` random strings. Negatives are ``n_samples`` identifiers built from code words, plus up
    to ``n_samples`` words from at most ``max_texts`` documents, each unchanged, uppercased and within an identifier.
    """
    ids = docs.sparkSession.range(n_samples, numPartitions=4)
    secrets = ids.select(
        _random_string("id").alias("token"), lit(True).alias("is_secret")
    )
    identifiers = ids.select(
        _random_identifier(
            _random_choice(split(lit(" ".join(CODE_WORDS)), " "), "id"), "id"
        ),
        lit(False),
    )
    texts = bounded_sample(
        docs.select(sanitize_text(text).alias("text")), max_texts, "text"
    )
    word_pattern = lit(r"(?<![\w+/-])[A-Z]?[a-z]{2,30}(?![\w+/-])")
    words = texts.select(
        explode(regexp_extract_all("text", word_pattern, 0)).alias("word")
    ).distinct()
    words = words.orderBy(uniform("word")).limit(n_samples)
    variants = explode(
        array("word", upper("word"), _random_identifier(col("word"), "word"))
    )
    return secrets.union(identifiers).union(words.select(variants, lit(False)))
