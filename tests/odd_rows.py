"""Edge-case rows to append to a snapshot.

All data is synthetic. The markup is deliberately malformed, built by concatenating random fragments,
and the triples, redirects and change feeds deliberately contain duplicates, cycles, ties and conflicts.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkloom.sources.tables import SCHEMAS

RESOURCE = "http://pt.dbpedia.example/resource/"
ONTOLOGY = "http://dbpedia.example/ontology/"

TITLES = [
    "Ka",
    "Vila Bo",
    "Vila_Bo",
    "Bo",
    "Bo Bo",
    "S.A. (sul)",
    "d'Alvu-Breta",
    "$1",
    "É𝒳",
    "Ka de Vila Bo do Sul",
]
TITLES += [f"Lu {number}" for number in range(30)]

_MARKUP = [
    *"[[ ]] {{ }} {[ ]} <[ ]> {| |} |- |+ || !! | ! = == * # : ; { } [ ] < > ( ) _ - ' '' ''' . ? $1 \\ %".split(),
    *"<!-- --> <ref> </ref> <ref/> <references/> <REF> <math> </math> <source> <source/> </source> <br/> </b>".split(),
    *"[[File: [[IMAGEM: [http://a.example &nbsp; &amp; -LRB- -LCB- _PLACE {x_1} #REDIRECT Ka Bo Vila é 🌲".split(),
    *[
        "<ref name=a>",
        "<ref\nname=a />",
        "\n",
        "\n",
        "\n|",
        "\n=",
        "\r\n",
        "\t",
        "\x0b",
        " ",
        " ",
        "\x85",
    ],
    *[" "] * 14,
    *[
        ". ",
        "! ",
        "é",
        "[[]]",
        "[[|]]",
        "[[ |Ka]]",
        "[[Ka| ]]",
        "[[Ka| ]]",
        "[[Bo|a|b]]",
        "[[Ka||]]",
    ],
    *["[[Ka|(x_y) {z} -]]", "[[Vila  Bo|a \t b]]", '[[a#b%"c"]]'],
]
_GOLD = [
    *(
        f'<EM CATEG="{category}">'
        for category in ("PESSOA", "LOCAL", "LOCAL|OBRA", "OBRA|LOCAL", "local", "")
    ),
    *["</EM>"] * 5,
    *["<", ">", '"', "(", ".", " ", " ", "\n", " ", *TITLES[:10]],
]
_CLASSES = [
    "Person",
    "Place",
    "Place",
    "Organisation",
    "Work",
    "Event",
    "Place/",
    "PersonRole",
    "Town",
    "Deep9",
]


def iri(title: str) -> str:
    return RESOURCE + title.replace(" ", "_")


def make_random_markup(rng: random.Random) -> str:
    def random_fragment() -> str:
        draw = rng.random()
        title = rng.choice(TITLES[:14])
        return (
            f"[[{title}]]"
            if draw < 0.12
            else f" {title} " if draw < 0.2 else rng.choice(_MARKUP)
        )

    return "".join(random_fragment() for _ in range(rng.randrange(40)))


def _random_triple_line(
    rng: random.Random, subject: str, predicate: str, obj: str
) -> str:
    templates = ["<{}> <{}> <{}> ."] * 12 + ["<{}>\t<{}>  <<{}>\x0b;\r", "{} {} {} . "]
    templates += [
        " <{}> <{}> <{}> .",
        "#<{}> <{}> <{}> .",
        "<{}> <{}> <{}>.",
        "<{}> <{}> <{}> . # x",
        "",
        " ",
    ]
    return rng.choice(templates).format(subject, predicate, obj)


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def random_iri() -> str:
        return iri(rng.choice(TITLES))

    def random_type_line() -> str:
        return _random_triple_line(
            rng,
            random_iri(),
            "http://rdf.example/syntax#type",
            ONTOLOGY + rng.choice(_CLASSES),
        )

    def random_body() -> str | None:
        keyword = rng.choice(
            ["#REDIRECT", "#Redirect ", " #redirect", "#REDIRECIONAMENTO  "]
        )
        return rng.choice(
            [
                None,
                "",
                " ",
                f"{keyword}[[{rng.choice(TITLES)}#a]]",
                *[make_random_markup(rng)] * 12,
            ]
        )

    def random_timestamps() -> tuple[datetime, datetime]:
        event_time = datetime(2024, 3, 1) + timedelta(days=rng.randrange(5) * 3)
        return event_time, event_time + timedelta(
            days=rng.choice([0, 0, 1, 6]), microseconds=rng.randrange(2)
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    subclass_predicate = "http://rdf.example/schema#subClassOf"
    class_chain = [
        f"{ONTOLOGY}Person",
        *(f"{ONTOLOGY}Deep{number}" for number in range(10)),
    ]
    operations = ["save", "save", "save", "delete"]
    redirect_chain = [
        (f"Via {number}", f"#REDIRECT [[Via {number + 1}]]") for number in range(20)
    ]
    return {
        "articles": with_duplicates(
            [(rng.choice(TITLES), random_body()) for _ in range(600)]
        )
        + redirect_chain,
        "instance_types": with_duplicates([(random_type_line(),) for _ in range(70)]),
        "redirects_transitive": with_duplicates(
            [
                (_random_triple_line(rng, random_iri(), "redirects", random_iri()),)
                for _ in range(20)
            ]
        ),
        "wikipedia_links": [
            (
                _random_triple_line(
                    rng, random_iri(), "isPrimaryTopicOf", "http://a.example/"
                ),
            )
            for _ in range(70)
        ],
        "page_links": with_duplicates(
            [
                (_random_triple_line(rng, random_iri(), "links", random_iri()),)
                for _ in range(250)
            ]
        ),
        "class_tree": [
            (f"<{child}> <{subclass_predicate}> <{parent}> .",)
            for parent, child in zip(class_chain, class_chain[1:])
        ],
        "dump_pages": [],
        "gold_docs": [
            (-number, "".join(rng.choices(_GOLD, k=number % 30)))
            for number in range(1, 120)
        ],
        "article_edits": with_duplicates(
            [
                (
                    number,
                    *random_timestamps(),
                    rng.choice(TITLES[:25]),
                    rng.choice(operations),
                    random_body(),
                )
                for number in range(120)
            ]
        ),
        "type_changes": with_duplicates(
            [
                (
                    number,
                    *random_timestamps(),
                    rng.choice(["add", "remove", "remove", "ADD"]),
                    random_type_line(),
                )
                for number in range(400)
            ]
        ),
    }


def write_edge_case_snapshot(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy the snapshot from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    edge_case_rows = make_edge_case_rows(seed)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in edge_case_rows[name]],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
