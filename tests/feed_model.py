"""Reference job feed parser built on Python's XML and HTML parsers, used to verify the Spark expressions."""

from html.parser import HTMLParser
from xml.etree import ElementTree

from tests.support import sql_rows


class _ParagraphParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.texts, self.is_open = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.texts.append("")
            self.is_open = True

    def handle_endtag(self, tag):
        self.is_open &= tag != "p"

    def handle_data(self, data):
        if self.is_open and self.cdata_elem is None:
            self.texts[-1] += data


def extract_paragraphs(html: str) -> list[str]:
    parser = _ParagraphParser()
    parser.feed(html)
    parser.close()
    return parser.texts


def parse_salary_bounds(salary: str) -> list[int] | None:
    lower, _, rest = salary.replace("’", "").partition(" - ")
    parts = [lower, rest.split(" ")[0]]
    is_range = all(
        part.isascii() and part.isdigit() and len(part) <= 15 for part in parts
    )
    return [int(part) for part in parts] if is_range else None


class FeedModel:
    """Expected parse results for a lake's job feed.

    Holds the `scanned` jobs, `postings` and `rejects`, plus per-job acceptance flags in `documents`.
    """

    def __init__(self, lake):
        self.scanned = []
        self.postings = []
        self.rejects = []
        self.documents = []
        for fetch_id, fetched_at, body in sql_rows(
            lake, "SELECT DISTINCT * FROM job_feed"
        ):
            try:
                jobs = ElementTree.fromstring(body or "").findall("job")
            except ElementTree.ParseError:
                self.rejects.append((fetch_id, 0, None, None, "bad_document"))
                self.documents.append((fetched_at, None))
            else:
                self.documents.append(
                    (
                        fetched_at,
                        [
                            self._read(fetch_id, fetched_at, *job)
                            for job in enumerate(jobs, 1)
                        ],
                    )
                )

    def snapshot_totals(self) -> list[tuple]:
        totals = []
        for snapshot in {fetched_at for fetched_at, _ in self.documents}:
            documents = [
                jobs for fetched_at, jobs in self.documents if fetched_at == snapshot
            ]
            accepted_flags = [
                is_accepted for jobs in documents for is_accepted in jobs or []
            ]
            technologies = [row[3] for row in self.postings if row[7] == snapshot]
            job_counts = accepted_flags.count(True), accepted_flags.count(False)
            totals.append(
                (
                    snapshot,
                    len(documents),
                    documents.count(None),
                    *job_counts,
                    len(technologies),
                    len(set(technologies)),
                )
            )
        return totals

    def _read(self, fetch_id, fetched_at, position, job) -> bool:
        job_id = job.get("id")
        html = job.findtext("description")
        pub_date = job.findtext("pubdate") or None
        salary = job.findtext("salary") or None
        self.scanned.append(
            (fetch_id, fetched_at, position, job_id, pub_date, salary, html)
        )
        bounds = parse_salary_bounds(salary or "")
        paragraphs = extract_paragraphs(html or "")
        reject_conditions = {
            "no_id": job_id is None,
            "bad_salary": not bounds,
            "no_technologies": len(paragraphs) < 7,
        }
        if reason := next(
            (name for name, applies in reject_conditions.items() if applies), None
        ):
            self.rejects.append((fetch_id, position, job_id, salary, reason))
            return False
        for technology in paragraphs[6][2:].split("- "):
            self.postings.append(
                (
                    job_id,
                    pub_date,
                    salary,
                    technology,
                    *bounds,
                    sum(bounds) / 2,
                    fetched_at,
                )
            )
        return True
