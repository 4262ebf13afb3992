"""Training examples for an unlabelled corpus, built by injecting synthetic PII into its passages.

Each entity appears once with a cue phrase and is then mentioned without one, which trains the
skip edges. Hard negatives (values that resemble PII) are injected the same way but not labelled.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from offercast.llm.skip_chain import Span

# Each entry is (kind, cue phrases, value formats). Format placeholders: N = capitalised word,
# w = lowercase word, A = uppercase letter, 9 = digit, H = hexadecimal key, K = alphanumeric key.
# An empty kind marks hard negatives.
_MENTION_TEMPLATES = [
    (
        "name",
        "Mr. {}|Mrs. {}|Ms. {}|Mr {}|Mrs {}|Miss {}|Dr. {}|Dr {}|Prof. {}|Dear {},|my name is {}"
        "|Name: {}|Regards, {}|Sincerely,\n{}|signed by {}|written by {}|contact {}|patient {}"
        "|Dear {},|Dear {}\n|Dear Mr. {},|Dear Ms. {},|Dear Dr. {},"
        "|{} was born|Herr {}|Frau {}|Monsieur {}|Madame {}|Mme {}|Sr. {}|Sra. {}|me llamo {}",
        "N|N|N N|N N|N N|N A. N|N N-N",
    ),
    (
        "address",
        "{}|at {}|Address: {}",
        "99 N Street|9 N Road|999 N Avenue|9999 N Lane|Calle N 99",
    ),
    (
        "address",
        "{}|lives at {}",
        "999 N Street|99 N Road|9 N Avenue|99 N Lane|9999 N N Street",
    ),
    ("account", "{}|number {}|SSN {}|IBAN {}", f"999-99-9999|{'9' * 16}|AA{'9' * 20}"),
    (
        "account",
        "account number {}|account {}|passport {}|customer no. {}",
        "99999999|A9999999",
    ),
    ("telephone", "{}|call {}|Phone: {}", "999-999-9999|999.999.9999"),
    ("telephone", "({}|call ({}", "999) 999-9999"),
    (
        "telephone",
        "Tel. {}|Phone: {}|Fax {}|mobile {}",
        "999 9999999|999-9999|9999999999",
    ),
    (
        "secret",
        'token = "{}"|secret = "{}"|api_key={}|"api_key": "{}"|token: {}|Bearer {}',
        "H|K",
    ),
    ("secret", 'password: {}|password = "{}"|passwd={}', "w|w9|N99|w9999|K"),
    (
        "",
        '{}|{}|in {}|the {}|by {}|is {}|{} was|the {} Company|Title: {}|"{}"',
        "N|N|N N|AAA",
    ),
    ("", "{}|{}|{}|({})", "N|N N|N N N|A. N|N-N|A.N|AAAA AAA"),
    (
        "",
        "{}|page {}|in {}|total: {}|order {}|version {}",
        "9|99|999|9999|99999999|9.9|99,999",
    ),
    ("", "({})|{})|{}", "9|99|999|9999|9 N|9) N|99 N N"),
    (
        "",
        "{}|on {}|from {}|ISBN {}",
        f"9999-99-99|99/99/9999|9999-9999|99:99|A99|{'9' * 13}",
    ),
    ("", 'commit {}|sha256: {}|checksum = "{}"|id={}', "H"),
    (
        "",
        'colour = "{}"|type: {}|"mode": "{}"|lang={}|the token {}|a password {}|my dear {}',
        "w",
    ),
]
_TRAILING_PUNCTUATION = ["", "", ",", "."]
_SYLLABLE_ONSETS = "b br c ch d f g h j k l m n p r s sch st t th v w z".split()
_SYLLABLE_RIMES = "a e i o u an el er in ia on or us ard é ü".split()


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int, seed: int = 42
) -> list[tuple[str, list[Span]]]:
    """Generate `n_examples` (text, spans) pairs, cycling through `passages`, which may be empty."""
    rng = random.Random(seed)
    return [
        _inject_synthetic_pii(rng, passage)
        for passage in islice(cycle(passages or [""]), n_examples)
    ]


def _inject_synthetic_pii(rng: random.Random, passage: str) -> tuple[str, list[Span]]:
    mentions = [mention for _ in range(5) for mention in _generate_mentions(rng)]
    # Drop tokens with digits: they may be real PII and must not become negative examples.
    parts = [part for part in passage.split(" ") if not re.search(r"\d", part)]
    parts += [_generate_word(rng) for _ in range(4 * len(mentions) - len(parts))]
    parts = [(part, "", "", "") for part in parts]
    positions = rng.sample(range(len(parts) + 1), len(mentions))
    for position, mention in sorted(zip(positions, mentions), reverse=True):
        parts.insert(position, mention)
    text, spans = "", []
    for prefix, value, suffix, kind in parts:
        start = len(text) + len(prefix)
        spans += [Span(kind, start, start + len(value))] if kind else []
        text += f"{prefix}{value}{suffix} "
    return text, spans


def _generate_mentions(rng: random.Random) -> Iterator[tuple[str, str, str, str]]:
    """Yield (prefix, value, suffix, kind) for each mention of one random entity."""
    # Names are the hardest to distinguish from their negatives, so oversample both.
    weights = [
        6 if formats.startswith("N|") else 1 for *_, formats in _MENTION_TEMPLATES
    ]
    [(kind, phrases, formats)] = rng.choices(_MENTION_TEMPLATES, weights)
    value_format = rng.choice(formats.split("|"))
    value = re.sub(
        r"9|(?<![a-z])[NwAHK](?![a-z])",
        lambda match: _fill_placeholder(rng, match[0]),
        value_format,
    )
    prefix, suffix = rng.choice(phrases.split("|")).split("{}")
    yield prefix, value, suffix or rng.choice(_TRAILING_PUNCTUATION), kind
    for _ in range(
        rng.choice([0, 0, 1, 1, 2, 3, 10] if formats.startswith("N|") else [0, 0, 0, 1])
    ):
        variant = value
        if formats.startswith("N|"):
            variant = rng.choice([value, value.split()[0], value.split()[-1]])
            variant = rng.choices(
                [variant, variant.upper(), variant + "s"], [10, 1, 2]
            )[0]
        prefix_template = rng.choice(["", "", "", "", "{}. ", "{}. ", "{}. {} "])
        prefix = prefix_template.format(
            _generate_word(rng), _generate_word(rng).capitalize()
        )
        yield prefix, variant, rng.choice(_TRAILING_PUNCTUATION), kind


def _generate_word(rng: random.Random) -> str:
    return "".join(
        rng.choice(_SYLLABLE_ONSETS) + rng.choice(_SYLLABLE_RIMES)
        for _ in range(rng.randint(2, 3))
    )


def _fill_placeholder(rng: random.Random, placeholder: str) -> str:
    if placeholder in "Nw":
        return (
            _generate_word(rng).capitalize()
            if placeholder == "N"
            else _generate_word(rng)
        )
    alphabet, length = {
        "9": (string.digits, 1),
        "A": (string.ascii_uppercase, 1),
        "H": (string.hexdigits[:16], rng.choice([16, 32, 40, 64])),
        "K": (string.ascii_letters + string.digits, rng.randint(10, 40)),
    }[placeholder]
    return "".join(rng.choices(alphabet, k=length))
