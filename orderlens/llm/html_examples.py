"""Synthetic pages with known main text, used to train the block classifier when no labelled data is available.

The pages use five common layouts, from fully semantic markup to none, with filler text of varying length.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PAGES_PER_LAYOUT = 40

# Placeholders: `{article}` is the main text, `{links}` a list of links, `{line}` a few words and `{prose}`
# variable-length text. Sections in square brackets are optional and randomly omitted.
_LAYOUTS = (
    """[<header><h2>{line}</h2></header>][<nav>{links}</nav>][<div class="cookie-notice">{prose}</div>]
    [<div>{prose}</div>]<article>{article}[<div class="ad">{prose}</div>][<footer>{line}</footer>]</article>
    [<div>{prose}</div>][<section id="comments"><h3>{line}</h3><p>{prose}</p><p>{prose}</p></section>]
    [<aside><p>{prose}</p>{links}</aside>][<footer>{prose}</footer>]""",
    """[{links}]<article>{article}</article>[{links}]""",
    """[<div role="banner">{line}</div>][<div>{links}</div>][<p>{prose}</p>]<main>[{links}]{article}
    [<form><p>{prose}</p></form>]</main>[<div><h3>{line}</h3><p>{prose}</p></div>][<footer>{links}</footer>]""",
    """[<div id="header">{line}</div>][<div class="menu">{links}</div>]<div id="content">[<div>{line}</div>]
    <div class="post">{article}</div>[<div class="comment">{prose}</div>]</div>
    [<div class="sidebar"><h4>{line}</h4>{prose}</div>][<div id="footer">{prose}</div>]""",
    """[<div>{line}</div>]{links}[<div class="promo">{prose}</div>]<div>{article}</div>{links}[<div>{line}</div>]""",
)


def _generate_filler_text(rng: random.Random, word: str, max_words: int) -> str:
    """Repeat `word` between 1 and `max_words` times, favouring shorter texts."""
    return " ".join([word] * round(max_words ** rng.random()))


def _generate_article(rng: random.Random) -> list[str]:
    """Generate HTML blocks for a title and its paragraphs, some with a link or a heading."""
    blocks = [f"<h1>{_generate_filler_text(rng, 'title', 16)}</h1>"]
    for _ in range(rng.randint(1, 8)):
        if rng.random() < 0.15:
            blocks.append(f"<h2>{_generate_filler_text(rng, 'heading', 8)}</h2>")
        link = (
            f' <a href="/">{_generate_filler_text(rng, "source", 8)}</a>'
            if rng.random() < 0.3
            else ""
        )
        blocks.append(f"<p>{_generate_filler_text(rng, 'story', 400)}{link}</p>")
    return blocks


def _generate_page(layout: str, rng: random.Random) -> tuple[str, str]:
    article = _generate_article(rng)
    generators = {
        "article": lambda: "".join(article),
        "links": lambda: "".join(
            f'<li><a href="/">{_generate_filler_text(rng, "link", 8)}</a></li>'
            for _ in range(rng.randint(2, 6))
        ),
        "line": lambda: _generate_filler_text(rng, "label", 8),
        "prose": lambda: _generate_filler_text(rng, "other", 120),
    }
    template = re.sub(
        r"\[(.*?)]", lambda match: match[1] if rng.random() < 0.7 else "", layout
    )
    return re.sub(r"{(\w+)}", lambda match: generators[match[1]](), template), re.sub(
        "<.*?>", "", " ".join(article)
    )


def generate_example_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Return a DataFrame of synthetic pages with `html` and `main_text` columns."""
    rng = random.Random(seed)
    pages = [
        _generate_page(layout, rng)
        for layout in _LAYOUTS
        for _ in range(PAGES_PER_LAYOUT)
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*pages)), names=["html", "main_text"])
    )
