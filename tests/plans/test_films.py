import html
import re

import pandas as pd

from millrace.plans.films import jobs
from tests.support import as_tuples, assert_same_rows, run_sql, read_output_csv

COLUMNS = "file_path card_no name_rus name_eng film_year duration_min director main_actors rating vote_count".split()


def parse_films_with_regex(data_dir):
    """Extract film records from the crawled pages using regexes instead of an HTML parser. Assumes consistent markup."""

    def extract(pattern, text):
        return (
            html.unescape(match[1]).strip()
            if (match := re.search(pattern, text, re.S))
            else ""
        )

    films = []
    for path, content in as_tuples(
        run_sql(
            data_dir,
            "SELECT file_path, file_bytes FROM crawl_files WHERE file_path LIKE 'films/%'",
        )
    ):
        cards = re.split(
            r'<div class="element[ "]', content.decode("cp1251").partition("-->")[2]
        )[1:]
        for card_no, card in enumerate(cards, start=1):
            captions = [
                *re.findall(r'<span class="gray">(.*?)</span>', card, re.S),
                "",
                "",
                "",
            ]
            title, minutes = re.fullmatch(
                r"(.*?)(?:(?:, )?(\d+) мин)?", html.unescape(captions[0]).strip()
            ).groups()
            year = extract(r'"year">\D*(\d+)', card)
            rating_text = extract(r"""title=["']([^"']*)""", card)
            actors = [
                html.unescape(name).strip()
                for name in re.findall(r">([^<]*)</a>", captions[2])
                if name != "..."
            ]
            films.append(
                (
                    path,
                    card_no,
                    extract(r'"name"><a[^>]*>([^<]*)', card),
                    title,
                    int(year) if year else None,
                    int(minutes or 0),
                )
                + (extract(r'"director">[^<]*<a[^>]*>([^<]*)', card), actors)
                + (
                    float(rating_text.partition(" ")[0] or 0),
                    int(re.sub(r"\D", "", rating_text.partition("(")[2]) or 0),
                )
            )
    return films


def test_extracted_cards_match_regex_reference(spark, data_dir, tmp_path):
    expected = parse_films_with_regex(data_dir)
    assert_same_rows(jobs.film_card_extract(spark, data_dir, str(tmp_path)), expected)
    written = read_output_csv(tmp_path / "films", sep="\t")
    assert (list(written), len(written)) == (COLUMNS, len(expected))


def test_year_statistics_exclude_missing_values(spark, data_dir):
    def aggregate_or_none(values, func):
        return values.agg(func).item() if len(values) else None

    expected = []
    for year, films in pd.DataFrame(
        parse_films_with_regex(data_dir), columns=COLUMNS
    ).groupby("film_year"):
        rated, well_rated, with_duration = (
            films[films.rating > 0],
            films[films.rating >= 6],
            films[films.duration_min > 0],
        )
        means = [
            aggregate_or_none(values, "mean")
            for values in (rated.rating, rated.vote_count, well_rated.vote_count)
        ]
        durations = [
            aggregate_or_none(with_duration.duration_min, func)
            for func in ("min", "mean", "max")
        ]
        expected.append((int(year), len(films), len(well_rated), *means, *durations))
    assert_same_rows(jobs.film_year_stats(spark, data_dir), expected)


def test_top_directors(spark, data_dir):
    counts = (
        pd.DataFrame(parse_films_with_regex(data_dir), columns=COLUMNS)
        .query("director != ''")
        .director.value_counts()
    )
    top_directors = sorted(
        counts[counts > 1].items(), key=lambda pair: (-pair[1], pair[0])
    )[:15]
    expected = [
        (rank, *pair, len(counts)) for rank, pair in enumerate(top_directors, start=1)
    ]
    assert_same_rows(jobs.film_top_directors(spark, data_dir), expected)


def test_parses_malformed_html(spark, tmp_path):
    # Synthetic page with adverts, unclosed tags and a card with all fields missing.
    page = """<div class=element><p class=name><a>advert</a></div>
    <DIV class='wide search_results'><script>'<div class="element">'</script><!-- <div class="element"> -->
      <div class="element"><p class="name"><a> Кот &amp; <b>пёс</b> </a><a>other</a><span class=year>с 2011–2013</span>
        <span class=gray>Up, 2 мин, Down, 95 мин</span></i><span class=gray><i class=director><a>Режиссёр</a></span>
        <span class=gray><a>А</a><a>...</a></span><div title="7.5 (1&nbsp;234 567)" class="rating"></div></div>
      <div class="element_pager"></div><div class="element"><span class="gray">80 мин</span></div>
      <div class="element"></div>
    </div><div class="element"><p class="name"><a>advert</a></p></div>"""
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages/1.html").write_bytes(page.encode("cp1251"))
    assert_same_rows(
        jobs.extract_film_folder(
            spark, str(tmp_path / "pages"), str(tmp_path / "out")
        ).drop("file_path"),
        [
            (
                1,
                "Кот & пёс",
                "Up, 2 мин, Down",
                2011,
                95,
                "Режиссёр",
                ["А"],
                7.5,
                1_234_567,
            ),
            (2, "", "", None, 80, "", [], 0.0, 0),
            (3, "", "", None, 0, "", [], 0.0, 0),
        ],
    )
