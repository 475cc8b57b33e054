"""Plain sequential models of the allocation and intake rules, for comparison with the Spark jobs."""

from __future__ import annotations

import base64
import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

FAR = datetime(9999, 1, 1, tzinfo=timezone.utc)


def load(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def naive(ts):
    return None if ts is None else ts.astimezone(timezone.utc).replace(tzinfo=None)


def open_counts(leads):
    counts = {}
    for lead in leads:
        if lead["estado"] == "ASIGNADO" and lead["agente"] is not None:
            counts[lead["agente"]] = counts.get(lead["agente"], 0) + 1
    return counts


def eligible(agents, leads, as_of, strict):
    counts = open_counts(leads)
    out = []
    for a in agents:
        seen = a["last_seen"]
        if a["estado"] != "ACTIVO" or seen is None:
            continue
        age = as_of - seen
        recent = age < timedelta(seconds=90) if strict else age <= timedelta(seconds=90)
        n = counts.get(a["email"], 0)
        if recent and n < a["max_leads"]:
            out.append((a, n))
    return out


def free_queue(leads):
    q = [lead for lead in leads if lead["estado"] == "NUEVO" and lead["agente"] is None]
    return sorted(q, key=lambda x: (x["fecha_gmail"] is None, x["fecha_gmail"] or FAR, x["message_id"]))


def assign_leads(leads, agents, as_of):
    elig = eligible(agents, leads, as_of, strict=False)
    elig.sort(key=lambda p: (p[1], p[0]["last_assigned"] is not None, p[0]["last_assigned"] or FAR,
                             p[0]["email"]))
    queue = free_queue(leads)
    out, i = {}, 0
    for a, n in elig:
        for _ in range(a["max_leads"] - n):
            if i >= len(queue):
                return out
            out[queue[i]["message_id"]] = (a["email"], i + 1)
            i += 1
    return out


def take_leads(leads, agents, requests):
    counts = open_counts(leads)
    room = {a["email"]: a["max_leads"] - counts.get(a["email"], 0) for a in agents}
    queue = free_queue(leads)
    taken, i, out = {}, 0, {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        actor = r["actor"]
        if actor not in room:
            out[r["seq"]] = ("unknown_agent", None)
        elif taken.get(actor, 0) >= room[actor]:
            out[r["seq"]] = ("full", None)
        elif i >= len(queue):
            out[r["seq"]] = ("empty_queue", None)
        else:
            out[r["seq"]] = ("taken", queue[i]["message_id"])
            taken[actor] = taken.get(actor, 0) + 1
            i += 1
    return out


def assign_followups(leads, agents, requests, as_of):
    by_key = {lead["message_id"]: lead for lead in leads}
    load = {a["email"]: [n, a["max_leads"]] for a, n in eligible(agents, leads, as_of, strict=True)}
    seen, out = set(), {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        key = r["message_id"]
        lead = by_key.get(key)
        first = key not in seen
        seen.add(key)
        if lead is None or lead["estado"] != "SEGUIMIENTO" or not first:
            out[r["seq"]] = ("not_followup", None)
            continue
        free = [(n, email) for email, (n, cap) in load.items() if n < cap]
        if not free:
            out[r["seq"]] = ("no_agent", None)
            continue
        n, email = min(free)
        load[email][0] += 1
        out[r["seq"]] = ("assigned", email)
    return out


def apply_assignments(leads, commands):
    state = {lead["message_id"]: dict(lead) for lead in leads}
    out = {}
    for c in sorted(commands, key=lambda r: r["seq"]):
        lead = state.get(c["message_id"])
        agent = c["actor"] if c["kind"] == "take_followup" else c["agent_email"]
        if lead is None:
            out[c["seq"]] = ("no_lead", None)
            continue
        if c["kind"] != "assign" and lead["estado"] != "SEGUIMIENTO":
            out[c["seq"]] = ("not_followup", lead["agente"])
            continue
        lead["estado"], lead["agente"], lead["updated_at"] = "ASIGNADO", agent, c["event_ts"]
        if c["kind"] != "take_followup":
            lead["fecha_asignacion"] = c["event_ts"]
        out[c["seq"]] = ("applied", agent)
    return out, state


def mail_key(mail_id: str) -> str:
    return "gmail_" + base64.b64encode(mail_id.encode("utf-8")).decode("ascii")


def ingest(leads, mail):
    known = {lead["message_id"] for lead in leads}
    arrivals = sorted({(m["id"], m["received_at"]) for m in mail}, key=lambda a: (a[1], a[0]))
    out = {}
    for mail_id, at in arrivals:
        key = mail_key(mail_id)
        if key in known:
            out[(mail_id, at)] = "duplicate"
        else:
            known.add(key)
            out[(mail_id, at)] = "inserted"
    return out
