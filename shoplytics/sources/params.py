"""Job parameters from a JSON document: date bounds and the target page flow."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FLOW = "1,2,3,4,5,6,7"


@dataclass(frozen=True)
class JobParams:
    start_date: str | None = None
    end_date: str | None = None
    target_page_flow: str = DEFAULT_FLOW
    task_id: str | None = None

    @property
    def flow(self) -> list[int]:
        return parse_flow(self.target_page_flow)


def parse_flow(text: str) -> list[int]:
    """``'1,2,3'`` to ``[1, 2, 3]``; blank entries are ignored."""
    return [int(p) for p in str(text).split(",") if p.strip()]


def _blank_to_none(value):
    if value is None:
        return None
    text = str(value).strip()
    return text or None


def load_params(document: "str | dict | JobParams | None") -> JobParams:
    """Read parameters from a JSON text, a path to a JSON file, or a dict.

    Keys are ``startDate``/``start_date``, ``endDate``/``end_date``,
    ``targetPageFlow``/``target_page_flow`` and ``taskId``/``task_id``.
    """
    if document is None:
        return JobParams()
    if isinstance(document, JobParams):
        return document
    if isinstance(document, dict):
        data = document
    else:
        text = str(document)
        if not text.lstrip().startswith("{"):
            text = Path(text).read_text(encoding="utf-8")
        data = json.loads(text)

    def pick(*names):
        for n in names:
            if n in data:
                return data[n]
        return None

    flow = pick("targetPageFlow", "target_page_flow")
    return JobParams(
        start_date=_blank_to_none(pick("startDate", "start_date")),
        end_date=_blank_to_none(pick("endDate", "end_date")),
        target_page_flow=str(flow) if flow is not None else DEFAULT_FLOW,
        task_id=_blank_to_none(pick("taskId", "task_id")),
    )
