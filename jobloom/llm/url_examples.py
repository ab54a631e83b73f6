"""Synthetic labelled URLs, for users without their own training data. All URLs are fictitious."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from jobloom.llm.expressions import create_literal_df

# Keywords typical of gambling, adult, pharmacy spam, piracy, scam and advertising sites.
BLOCKED_WORDS = """casino poker slots jackpot roulette blackjack bets betting lottery bingo gamble porn xxx adult
    escort nude erotic sexcam hentai viagra cialis pills steroids warez torrent keygen cracked pirate payday free-money
    get-rich prize-claim giveaway replica phishing malware spam ads adserver ad-tracker popunder""".split()
BENIGN_WORDS = """news daily journal science library museum school university city council health garden recipes
    travel history music theatre software docs wiki forum weather sports books research energy nature photo market
    language teacher family design example project archive review""".split()

# URL components that carry no signal, so they are sampled equally for both classes.
NEUTRAL_WORDS = "best top my the online world club zone hub win now 24 365".split()
SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "en.", "shop.")
DOMAIN_SUFFIXES = (
    "com org net info io de fr es co.uk example.com example.org example.net".split()
)
PATH_PREFIXES = ("", "", "/en", "/de", "/fr", "/es", "/post", "/2024/05", "/page")


def generate_seed_urls(
    spark: SparkSession, size: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate (url, blocked) rows. One third are blocked and contain a blocked word in either the host or the path."""
    rng = random.Random(seed)

    def generate_benign_word() -> str:
        letters = "".join(
            rng.choices(string.ascii_lowercase + "aeiouthnrs" * 3, k=rng.randint(3, 8))
        )
        # Add hard negatives: half of a blocked word can occur in a benign one, such as `fishing` or `table`.
        blocked_word = rng.choice(BLOCKED_WORDS)
        hard_negatives = (
            blocked_word[: len(blocked_word) // 2] + letters,
            letters + blocked_word[-(len(blocked_word) // 2) :],
        )
        return rng.choice([*rng.choices(BENIGN_WORDS, k=2), letters, *hard_negatives])

    def generate_slug(word: str) -> str:
        filler_words = [
            rng.choice([generate_benign_word(), rng.choice(NEUTRAL_WORDS)])
            for _ in range(rng.randint(0, 2))
        ]
        return rng.choice(["-", ""]).join(
            rng.sample([word, *filler_words], len(filler_words) + 1)
        )

    def generate_url(blocked: bool) -> str:
        blocked_in_host = blocked and rng.random() < 0.65
        site = generate_slug(
            rng.choice(BLOCKED_WORDS) if blocked_in_host else generate_benign_word()
        )
        page = rng.choice(
            [
                str(rng.randrange(100_000)),
                generate_slug(generate_benign_word()),
                generate_slug(generate_benign_word()),
                "",
            ]
        )
        page = (
            generate_slug(rng.choice(BLOCKED_WORDS))
            if blocked and not blocked_in_host
            else page
        )
        host = f"{rng.choice(SUBDOMAINS)}{site}.{rng.choice(DOMAIN_SUFFIXES)}"
        return f"https://{host}{rng.choice(PATH_PREFIXES)}/{page}{rng.choice(['', '/', '.html']) if page else ''}"

    rows = [
        {"url": generate_url(i % 3 == 0), "blocked": i % 3 == 0} for i in range(size)
    ]
    return create_literal_df(spark, rows, "url string, blocked boolean")
