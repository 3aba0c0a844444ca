"""Small feeds with nulls, invalid values, duplicates and ties, skewed so one customer has a third of the rows.

All people, document numbers, addresses and corrupted text are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta

from tests import samples
from tests.samples import Row, make_embedding

TIME_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    " %Y-%m-%dt%H:%M:%S.5z ",
    "%Y-%m-%dT%H:%M:%S-05:30",
]
INVALID_TIMES = [None, "NA", "2026-02-30", "2026-01-01 24:00:00"]
EDGE_TIMES = [
    "1969-12-31 23:59:59.9",
    "2026-03-08 02:30:00",
    "2024-02-29",
    "0001-01-01",
    "9999-12-31 23:59:59",
]
EDGE_CASE_NUMBERS = [None, "abc", " 1.5e2 ", "-7", "1e999", "12f", "85,5", "0", "+.5"]
WORDS = ["de", "la", "atención", "cita", "m²", "予約", "dolor_2", "🙂", "PAGO", "ñu"]


class EdgeCaseRowGenerator(random.Random):
    """Random generator of field values and rows that include edge cases."""

    def mostly(self, typical: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else typical

    def with_repeats(self, rows: list[Row]) -> list[Row]:
        return self.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    def time(self) -> str | None:
        timestamp = datetime(2025, 12, 1) + timedelta(
            seconds=self.randrange(100 * 86_400)
        )
        return self.mostly(
            timestamp.strftime(self.choice(TIME_FORMATS)), *INVALID_TIMES, *EDGE_TIMES
        )

    def number(self) -> str | None:
        return self.mostly(str(self.randrange(2000) / 4), *EDGE_CASE_NUMBERS)

    def customer_id(self) -> str | None:
        typical_id = self.choice(
            ["1", str(self.randrange(40)), f"c{self.randrange(9)}"]
        )
        return self.mostly(typical_id, None, "007", "7.0", "7 ", "na")

    def words(self, count: int) -> str:
        return " ".join(self.choices(WORDS, k=count))

    def detail(self) -> str | None:
        latency = self.choice(
            [self.randrange(50), self.random(), '" 12 "', "null", "true", "[1]", '"x"']
        )
        status_code = self.choice([200, 500, '"503"', 599.5, 600])
        note = f'{self.words(4)} \\"n{self.randrange(99)}\\"'
        valid_json = f'{{"latencia_ms": {latency},\n "status_code": {status_code}, "motivo": "{note}"}}'
        return self.mostly(
            valid_json,
            valid_json[:-3],
            valid_json + " x",
            "{}",
            " ",
            None,
            '{"latencia_ms": 1, "latencia_ms": 2}',
        )

    def visit(self) -> Row:
        return samples.visit(
            self.mostly(self.randrange(300), "", "v1", "V1"),
            self.customer_id(),
            documento_cliente=self.mostly(
                f"{self.randrange(9000):06d}", "0", "1234", None
            ),
            fecha_atencion=self.time(),
            fecha_proceso=self.time(),
            valor_facturado=self.number(),
            estado=self.choice(
                ["Completado", "\tcompletado\xa0", "Cancelado", "COMPLETADO"]
            ),
            codigo_cups=f"0{self.randrange(3)}0101",
            canal_ingreso=self.choice(["web", "App", "WEB"]),
            json_detalle=self.detail(),
        )

    def customer(self) -> Row:
        return samples.customer(
            self.customer_id(),
            fecha_registro=self.time(),
            segmento=self.choice(["EPS", "eps", "Convenio", "Convenio "]),
            ciudad=self.mostly(
                self.choice(["Bogotá", "Cali", "Río, D.E.", "Ñu", "Zeta"]),
                None,
                "Bogota\N{COMBINING ACUTE ACCENT}",
            ),
            score_crediticio=self.mostly(
                str(self.randrange(950)), "700.0", "700.5", "s/d", "7e2", "1e30"
            ),
        )

    def event(self) -> Row:
        metadata = {
            "ip": self.mostly("192.0.2.1", None),
            "dispositivo": self.choice([None, {"modelo": "x", "idioma": None}]),
            "etiquetas": self.mostly([], None, ["a"]),
        }
        return samples.event(
            id_evento=self.mostly(str(self.randrange(400)), None, ""),
            id_cliente=self.customer_id(),
            tipo_evento=self.choice(["login", "LOGIN", "api_call", None]),
            event_name=self.mostly(None, "old"),
            plataforma=self.choice(["Web", "iOS", "", "N/A", None]),
            event_ts=self.time(),
            version_app=self.choice(["1.0", "2.0", None]),
            latencia_ms=self.number(),
            metadata=self.mostly(metadata, None),
            json_detalle=self.detail(),
        )

    def content(self) -> str | bytes | None:
        text = self.words(self.randrange(400))
        corrupted = [
            text + " " * 950 + "x",
            "\N{BYTE ORDER MARK}a\r\nb\rc" + text,
            b"\xe2\x82 \xff" + text.encode(),
        ]
        return self.choice([text, text, *corrupted, "", " \n", None])

    def change(self, change_id: int) -> Row:
        return samples.change(
            change_id, _path(self.randrange(8, 32)), self.content(), change_id % 5 == 0
        )

    def embedding(self) -> list:
        valid_embedding = make_embedding(*(self.randrange(-2, 3) / 2 for _ in range(4)))
        invalid_embeddings = [
            valid_embedding[:9],
            make_embedding(None),
            make_embedding(math.nan),
            make_embedding(-math.inf),
        ]
        return self.mostly(
            self.choice([valid_embedding, valid_embedding, make_embedding(1.0)]),
            *invalid_embeddings,
            make_embedding(9.0),
        )

    def file_name(self) -> str:
        return self.choice(
            ["guia.md", f"m{self.randrange(12)}.md", self.mostly("ñ.md", "")]
        )

    def chunk(self, chunk_id: int) -> Row:
        text = self.words(self.randrange(9))
        return samples.chunk(
            chunk_id, self.file_name(), self.randrange(1, 4), self.embedding(), text
        )

    def question(self, question_id: int) -> Row:
        texts = [self.words(3)] * 9 + [
            None,
            "",
            " ",
            "a" * 2000,
            "🙂" * 2001,
            self.words(200),
        ]
        return samples.question(
            question_id, self.mostly(self.embedding(), None), self.choice(texts)
        )

    def citation(self) -> Row | None:
        return self.mostly(
            {
                "archivo": self.file_name(),
                "fragmento": self.mostly(self.randrange(1, 4), None),
            },
            None,
            {},
        )

    def record(self, audit_id: int) -> Row:
        # Time windows covering 0001-01-01 would start before the minimum year of Python's datetime.
        logged_at = (self.time() or "ayer").replace("0001-01-01", "0001-01-02")
        citations = [self.citation() for _ in range(self.randrange(6))]
        return {
            "audit_id": audit_id,
            "ts": logged_at,
            "pregunta": self.mostly(self.words(1), " DE\xa0\n la ", "de la"),
            "citas": self.mostly(
                citations, [{"archivo": "solo.md", "fragmento": 1}], citations * 3
            ),
            "respuesta_preview": "…",
        }

    def request(self, request_id: int) -> Row:
        latency = self.choice(
            [
                self.random() * 900,
                None,
                -1.0,
                300.0,
                300.04,
                800.0,
                2500.0,
                math.nan,
                math.inf,
            ]
        )
        return samples.request(
            request_id,
            self.randrange(9) / 2,
            latency,
            self.choice(["/ask", "/kpis", None]),
        )


def _path(index: int) -> str:
    return f"kb/área {index % 3}/guía+{index // 3}" + (".md" if index % 7 else ".MD")


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[Row]]:
    """Generate rows for every feed, keyed by feed name."""
    generator = EdgeCaseRowGenerator(seed)
    return {
        "raw_visits": generator.with_repeats([generator.visit() for _ in range(400)]),
        "visit_updates": generator.with_repeats(
            [samples.update(i) | generator.visit() for i in range(60)]
        ),
        "raw_customers": generator.with_repeats(
            [generator.customer() for _ in range(60)]
        ),
        "raw_events": generator.with_repeats([generator.event() for _ in range(400)]),
        "kb_files": [
            samples.make_manual_row(_path(i), generator.content()) for i in range(24)
        ],
        "kb_changes": generator.with_repeats([generator.change(i) for i in range(40)]),
        "kb_index": [generator.chunk(200 - i) for i in range(60)],
        "questions": generator.with_repeats([generator.question(i) for i in range(50)]),
        "ask_audit": [generator.record(i) for i in range(120)],
        "api_requests": generator.with_repeats(
            [generator.request(i) for i in range(80)]
        ),
    }
