"""Made-up pages with known main text, to train and test the page model.

Each page draws its layout, the blocks of its article and the furniture around
and inside it by its number, so the same number always gives the same page.
`data-main` marks the element that holds the article, `data-off` marks parts
inside it that do not belong to it.
"""

from __future__ import annotations

import random

_WORDS = ("the council agreed on a new plan for old harbour after long evening of talks and work first quay is to begin in spring "
          "residents had asked more trees fewer cars place where boats can land with engine data market sample result value").split()
_LINKS = ("Home", "News", "Sport", "About us", "Contact", "Archive", "Help", "Jobs")

# What may hold the article; `{}` is its inside.
HOLDERS = ["<article data-main>{}</article>", "<main data-main>{}</main>", '<div id="content" data-main>{}</div>',
           '<div class="post" data-main>{}</div>', "<div data-main>{}</div>", '<section class="story" data-main>{}</section>',
           '<div class="wrapper"><div class="text" data-main>{}</div></div>', "<main><article data-main>{}</article></main>",
           '<table><tr><td class="main" data-main>{}</td></tr></table>', '<div class="page"><div><article data-main>{}</article></div></div>']
# Blocks of an article besides plain paragraphs: `{s}` is a sentence, `{t}` a few words, `{l}` a link.
BLOCKS = ["<h2>{t}</h2><p>{s}</p>", "<p>{l}</p>", "<ul><li>{l}</li><li>{l}</li></ul>", "<ul><li>{t}</li><li>{s}</li></ul>", "<p>{t}</p>",
          "<blockquote>{s}</blockquote>", "<table><tr><td>{t}</td><td>12</td></tr></table>", "<pre>a = 1</pre>", "<div><p>{s}</p></div>",
          '<p id="search-results">{s}</p>', '<p class="notice">{s}</p>', "<ol><li>{l} {t}</li></ol>", "<p>{s} {l}. <b>{t}</b></p>",
          '<h3 id="comments-on-the-plan">{t}</h3><p>{s}</p>', "<section><h2>{t}</h2><p>{s}</p></section>", "<dl><dt>{t}</dt><dd>{s}</dd></dl>",
          "<figure><figcaption>{t}</figcaption></figure>", "<header><h1>{t}</h1></header>", "<p><em>{s}</em></p>", "<div>{s}</div>"]
# Furniture inside an article, marked off.
INSIDE = ['<div class="share" data-off>{l} {l}</div>', "<aside data-off><p>{s}</p></aside>", "<footer data-off><p>{t} {l}</p></footer>",
          '<section class="comments" data-off><h3>Comments</h3><p>{s}</p><p>{s}</p></section>', '<div class="ad" data-off>{s}</div>',
          '<div id="comments" data-off><ul><li><p>{s}</p></li><li>{t}</li></ul></div>', "<nav data-off><ul><li>{l}</li><li>{l}</li></ul></nav>",
          '<div class="related" data-off><ul><li>{l}</li><li>{l}</li></ul></div>', "<form data-off><label>{t}</label><p>{s}</p></form>"]
BEFORE = ["<nav><ul>{m}</ul></nav>", '<div class="menu">{l} {l} {l}</div>', "<header>{l}<p>{t}</p></header>", "<div><ul>{m}</ul></div>",
          '<div class="cookie-notice"><p>{s}</p></div>', '<div class="ad">{s}</div>', '<div id="banner"><p>{s}</p></div>', "<ul>{m}</ul>",
          '<div role="search"><form><label>{t}</label></form></div>', '<div class="breadcrumb">{l} {l} {t}</div>']
AFTER = ["<footer>{s}</footer>", '<div id="footer"><p>{t}. {l}</p></div>', '<div class="sidebar"><h3>{t}</h3><ul>{m}</ul></div>',
         "<aside><h3>{t}</h3><p>{s}</p></aside>", '<div class="comments"><div class="comment"><p>{s}</p></div><p>{s}</p></div>',
         '<div class="newsletter"><p>{s}</p></div>', "<form><p>{s}</p></form>", '<div class="related"><ul>{m}</ul><p>{t}</p></div>',
         "<div>{l} {l} {l}</div>", '<section id="comments"><p>{s}</p></section>', "<footer><p>{t}</p><ul>{m}</ul></footer>"]


def page(number: int) -> str:
    draw = random.Random(number)

    def words(least: int, most: int) -> str:
        return " ".join(draw.choices(_WORDS, k=draw.randint(least, most))).capitalize()

    def filled(part: str) -> str:
        for key, text in (("{s}", lambda: words(8, 60) + "."), ("{t}", lambda: words(1, 5)),
                          ("{l}", lambda: f'<a href="/x">{draw.choice((draw.choice(_LINKS), words(2, 12)))}</a>'),
                          ("{m}", lambda: "".join(f'<li><a href="/{n}">{n}</a></li>' for n in draw.sample(_LINKS, 5)))):
            while key in part:
                part = part.replace(key, text(), 1)
        return part

    blocks = ["<p>{s}</p>"] * draw.randint(1, 3) + draw.sample(BLOCKS, draw.randint(1, 4)) + draw.sample(INSIDE, draw.randint(0, 2))
    draw.shuffle(blocks)
    article = "<h1>{t}</h1>" * draw.randint(0, 1) + "".join(blocks)
    if number % 12 == 0:  # a page of nothing but its article
        return filled(f"<body data-main>{article}</body>")
    before, after = (draw.sample(parts, draw.randint(1, 3)) for parts in (BEFORE, AFTER))
    return filled("<body>" + "".join(before) + HOLDERS[number % len(HOLDERS)].replace("{}", article) + "".join(after) + "</body>")


# Pages with higher numbers stay unseen and may serve as a test.
PAGES = tuple(page(n) for n in range(120))
