"""Tests for HTML text extraction. All pages, well-formed or malformed, are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.dom import align_trees, parse
from tallyhouse.llm.html_extraction import extract_main_text
from tests.builders import rows
from tests.llm.corpus import PAGE_SCHEMA, generate_text, table


def run_extraction(spark, pages):
    result = extract_main_text(
        table(spark, PAGE_SCHEMA, ((i, *page) for i, page in enumerate(pages)))
    )
    records = rows(result, "page_id", "text", "n_chars")
    assert all(len(text) == n_chars for _, text, n_chars in records)
    return [text for _, text, _ in records]


def test_removes_template_text_repeated_at_same_dom_position(spark):
    def make_page(number, banner=""):
        # No tag or class identifies the template, and some pages have an extra element.
        return (
            f"<body>{banner}<div class=a>Acme Daily</div><div class=b><h2>Story {number}</h2>"
            f"{f'<p>Part of {number}</p>' * (1 + number % 2)}{'<p>Acme Daily' * (number == 0)}"
            "</div><div class=c><p>All rights reserved</div>"
        )

    pages = [(f"http://A.test/{i}", make_page(i)) for i in range(4)]
    pages += [("http://a.test/4", make_page(4, "<section>Breaking</section>"))]
    pages += [("http://b.test/", make_page(2))] * 5 + [
        (None, make_page(i)) for i in (2, 4, 6)
    ]

    full_text = "Acme Daily\n\nStory {0}\n\nPart of {0}\n\nAll rights reserved"
    assert run_extraction(spark, pages) == [
        "Story 0\n\nPart of 0\n\nAcme Daily",
        "Story 1\n\nPart of 1\n\nPart of 1",
        "Story 2\n\nPart of 2",
        "Story 3\n\nPart of 3\n\nPart of 3",
        "Breaking\n\nStory 4\n\nPart of 4",
        *map(full_text.format, (2, 2, 2, 2, 2, 2, 4, 6)),
    ]


def test_removes_text_inside_article_tag_only_if_repeated_on_many_pages(spark):
    def make_site_pages(host, count):
        article = "<article><p>Story {}<p>Tell a friend"
        return [(f"http://{host}/", article.format(i)) for i in range(count)]

    assert run_extraction(
        spark, make_site_pages("few.test", 4) + make_site_pages("many.test", 10)
    ) == [
        *(f"Story {i}\n\nTell a friend" for i in range(4)),
        *(f"Story {i}" for i in range(10)),
    ]


def test_removes_non_repeating_boilerplate_based_on_markup(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(3000)]
    expected = {
        "<head><title>T</title><style>p{}</style><script>x='</p>'</script></head><nav>menu</nav>"
        "<header>site</header><p>stray<article><header><h1>A &amp; B</h1></header><!-- <p>no -->"
        "<p> one\n\t<b>two</b><br>three <button>Like</button>&lt;p&gt;&#233;"
        "<div class='ad'>buy</div><ul><li>x<li><a href='a>b'>y</a></ul><form><p>Name</form>"
        "<section id=comments><article>first!</article></section></article>"
        "<aside>more</aside><footer>foot": "A & B\n\none two three <p>é\n\nx\n\ny",
        "<div class=has-sidebar><a>Home</a> | <a>About</a>"
        "<p>See <a>this</a>.<p hidden>no": "See this.",
        "1 < 2 <P>cut <span class=advert>off</P><p>on<b": "1 < 2\n\ncut\n\non",
        "<div>" * 5000 + "deep": "deep",
        "".join(f"<p>{text}" for text in paragraphs): "\n\n".join(paragraphs),
        "<script>never closed": "",
        "": "",
        None: "",
    }
    pages = [(f"http://{i}.test/", html) for i, html in enumerate(expected)]
    assert run_extraction(spark, pages) == list(expected.values())


def test_extracts_article_from_page_wrapped_in_form(spark):
    page = (
        "<form id=page><nav>menu</nav><p>Search<aside><article>teaser</article></aside>"
        "<div><article><p>story<form><p>Reply<article>preview</article></form></article></div>"
    )
    assert run_extraction(spark, [("http://a.test/", page)]) == ["story"]


def test_character_references_of_any_length_are_decoded():
    _, blocks = parse(
        f"<p>&#{'0' * 5000}65;&#{'9' * 5000};&#{'0' * 5000};&#0001114109;&#66"
    )
    assert [block.text for block in blocks] == ["A\ufffd\ufffd\U0010fffdB"]


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def match_trees_brute_force(left, right):
    """Return the size of the largest order-preserving tree matching by exhaustive search."""

    def match_children(xs, ys):
        if not xs or not ys:
            return 0
        paired_score = match_trees_brute_force(xs[0], ys[0]) + match_children(
            xs[1:], ys[1:]
        )
        return max(paired_score, match_children(xs[1:], ys), match_children(xs, ys[1:]))

    return 1 + match_children(left[1], right[1]) if left[0] == right[0] else 0


LABELS = st.sampled_from("ab")
TREES = st.recursive(
    st.tuples(LABELS, st.just(())),
    lambda trees: st.tuples(LABELS, st.lists(trees, max_size=4).map(tuple)),
    max_leaves=10,
)


@settings(deadline=None, database=None)
@given(TREES, TREES)
def test_tree_alignment_is_optimal_and_preserves_order(left, right):
    alignment = align_trees(left, right)
    assert (
        len(set(alignment.values()))
        == len(alignment)
        == match_trees_brute_force(left, right)
    )
    assert [alignment[position] for position in sorted(alignment)] == sorted(
        alignment.values()
    )


HTML_FRAGMENTS = "< > / = ' & ; x <p> </p> <li> </div> <div> <a> <svg> <!--".split()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_malformed_html(fragments):
    _, blocks = parse("".join(fragments))
    assert all(block.text and block.text == block.text.strip() for block in blocks)
