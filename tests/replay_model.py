"""Plain-Python sequential models of the request-log merges, used as brute-force references.

Each model walks the distinct commands in seq order, one at a time, exactly as
the rules read; the Spark operators must give the same final tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation


def distinct_commands(rows, ops):
    seen = {}
    for r in rows:
        if r["op"] in ops and r["seq"] not in seen:
            seen[r["seq"]] = r
    return [seen[k] for k in sorted(seen)]


def body(r):
    t = r["body"]
    if t is None:
        return None
    try:
        v = json.loads(t)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def as_text(v):
    """A JSON value as the text Spark's map<string,string> parse gives."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def positive_amount(v):
    t = as_text(v)
    if t is None:
        return None
    try:
        d = Decimal(t.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d <= 0:
        return None
    return d.quantize(Decimal("0.01"))


def non_negative_int(v):
    t = as_text(v)
    if t is None or not re.fullmatch(r"[0-9]+(\.0+)?", t.strip()):
        return None
    return int(Decimal(t.strip()))


def favorites(snapshot_rows, command_rows):
    state = {(r["userID"], r["productID"]): r["added_at"] for r in snapshot_rows}
    for c in distinct_commands(command_rows, {"favorite.add", "favorite.remove"}):
        if c["actor"] is None or c["target"] is None:
            continue
        k = (c["actor"], c["target"])
        if c["op"] == "favorite.add":
            state.setdefault(k, c["ts"])
        else:
            state.pop(k, None)
    return state


def patches(products, command_rows):
    prods = {p["productID"]: dict(p) for p in products}
    changed = set()
    for c in distinct_commands(command_rows, {"product.patch"}):
        p = prods.get(c["target"])
        if p is None or c["actor"] != p["supplierID"]:
            continue
        b = body(c) or {}
        sup = {f: b.get(f) is not None for f in ("name", "description", "price", "stock")}
        if not any(sup.values()):
            continue
        price = positive_amount(b.get("price")) if sup["price"] else None
        stock = non_negative_int(b.get("stock")) if sup["stock"] else None
        if (sup["price"] and price is None) or (sup["stock"] and stock is None):
            continue
        if sup["name"]:
            p["name"] = as_text(b["name"]).strip()
        if sup["description"]:
            p["description"] = as_text(b["description"]).strip()
        if sup["price"]:
            p["price"] = price
        if sup["stock"]:
            p["stock"] = stock
        changed.add(p["productID"])
    return {k: prods[k] for k in changed}


def _ts(v):
    t = as_text(v)
    if t is None:
        return None
    try:
        x = dt.datetime.fromisoformat(t.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if x.tzinfo is None:
        x = x.replace(tzinfo=dt.timezone.utc)
    return x


def sales(products, command_rows):
    prods = {p["productID"]: dict(p) for p in products}
    changed = set()
    for c in distinct_commands(command_rows, {"sale.apply", "sale.remove"}):
        p = prods.get(c["target"])
        if p is None or c["actor"] != p["supplierID"]:
            continue
        if c["op"] == "sale.apply":
            b = body(c) or {}
            dp, s, e = positive_amount(b.get("discount_price")), _ts(b.get("sale_start")), _ts(b.get("sale_end"))
            if dp is None or s is None or e is None:
                continue
            if p["original_price"] is None:
                p["original_price"] = p["price"]
            p["price"], p["discount_price"], p["sale_start"], p["sale_end"] = dp, dp, s, e
        else:
            if p["original_price"] is None:
                continue
            p["price"] = p["original_price"]
            p["discount_price"] = p["sale_start"] = p["sale_end"] = None
        changed.add(p["productID"])
    return {k: prods[k] for k in changed}


def cart_items(cart_rows):
    carts = {}
    for r in cart_rows:
        items = []
        t = r["items"]
        try:
            v = json.loads(t) if t is not None else None
        except ValueError:
            v = None
        if isinstance(v, list):
            for e in v:
                e = e if isinstance(e, dict) else {}
                q = e.get("quantity")
                qt = as_text(q)
                try:
                    qi = int(qt.strip()) if qt is not None else 1
                except ValueError:
                    qi = 1
                items.append([as_text(e.get("productID")), qi])
        carts[r["userID"]] = items
    return carts


def carts(cart_rows, command_rows, checkouts_reset=False):
    """Final carts, refused seqs and, when checkouts reset, the items each checkout read."""
    state = cart_items(cart_rows)
    refused, reads = [], {}
    ops = {"cart.add", "cart.decrease", "cart.remove", "cart.clear"} | ({"checkout.submit"} if checkouts_reset else set())
    for c in distinct_commands(command_rows, ops):
        u = c["actor"]
        if u is None:
            continue
        items = state.setdefault(u, [])
        p = c["target"]
        if c["op"] == "cart.add":
            hit = next((i for i in items if i[0] == p), None)
            if hit:
                hit[1] += 1
            else:
                items.append([p, 1])
        elif c["op"] == "cart.decrease":
            idx = next((k for k, i in enumerate(items) if i[0] == p), None)
            if idx is None:
                refused.append(c["seq"])
            else:
                items[idx][1] -= 1
                if items[idx][1] <= 0:
                    items.pop(idx)
        elif c["op"] == "cart.remove":
            if not any(i[0] == p for i in items):
                refused.append(c["seq"])
            else:
                state[u] = [i for i in items if i[0] != p]
        elif c["op"] == "cart.clear":
            state[u] = []
        else:
            reads[c["seq"]] = [list(i) for i in items]
            state[u] = []
    return state, refused, reads


def _int_text(v):
    t = as_text(v)
    if t is None or not re.fullmatch(r"[0-9]+(\.0+)?", t.strip()):
        return None
    return int(Decimal(t.strip()))


def _nonblank(v):
    t = as_text(v)
    return t is not None and t.strip() != ""


def reviews(review_rows, product_rows, command_rows):
    """Final reviews keyed by (reviewID or ('new', seq)) -> (productID, userID, rating, comment)."""
    products = {p["productID"] for p in product_rows}
    live = {r["reviewID"]: [r["productID"], r["userID"], r["rating"], r["comment"]] for r in review_rows}
    top = max(live)
    for c in distinct_commands(command_rows, {"review.add", "review.edit", "review.delete"}):
        b = body(c)
        if c["op"] == "review.add":
            if b is None:
                continue
            rating = _int_text(b.get("rating"))
            if rating is None or not 1 <= rating <= 5 or c["target"] not in products:
                continue
            if c["actor"] is None or any(v[0] == c["target"] and v[1] == c["actor"] for v in live.values()):
                continue
            top += 1
            live[top] = [c["target"], c["actor"], rating, as_text(b.get("comment"))]
        else:
            try:
                rid = int(c["target"].strip())
            except (AttributeError, ValueError):
                continue
            r = live.get(rid)
            if r is None or r[1] != c["actor"]:
                continue
            if c["op"] == "review.delete":
                del live[rid]
            else:
                if b is None:
                    continue
                rating = _int_text(b.get("rating"))
                if rating is None or not 1 <= rating <= 5:
                    continue
                r[2], r[3] = rating, as_text(b.get("comment"))
    return live


ADDRESS_FIELDS = ("full_name", "address_line", "city", "state_region", "zip_code", "country")


def addresses(address_rows, command_rows):
    live = {a["addressID"]: dict(a) for a in address_rows}
    top = max(live)
    for c in distinct_commands(command_rows, {"address.add", "address.edit", "address.delete", "address.select"}):
        b = body(c)
        ok_fields = b is not None and all(_nonblank(b.get(f)) for f in ADDRESS_FIELDS)
        if c["op"] == "address.add":
            if ok_fields and c["actor"] is not None:
                top += 1
                live[top] = {"userID": c["actor"], **{f: as_text(b[f]) for f in ADDRESS_FIELDS},
                             "is_selected": False}
            continue
        try:
            aid = int(c["target"].strip())
        except (AttributeError, ValueError):
            continue
        a = live.get(aid)
        if a is None or a["userID"] != c["actor"]:
            continue
        if c["op"] == "address.delete":
            del live[aid]
        elif c["op"] == "address.edit":
            if ok_fields:
                a.update({f: as_text(b[f]) for f in ADDRESS_FIELDS})
        else:
            for other in live.values():
                if other["userID"] == a["userID"]:
                    other["is_selected"] = False
            a["is_selected"] = True
    return live


def _card(b, ts):
    if b is None or not _nonblank(b.get("nameOnCard")):
        return None
    number, expiry, cvv = as_text(b.get("cardNumber")), as_text(b.get("expiryDate")), as_text(b.get("cvv"))
    if number is None or not re.fullmatch(r"[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{4}", number):
        return None
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})", expiry or "")
    if not m or not 1 <= int(m.group(1)) <= 12:
        return None
    month, year = int(m.group(1)), 2000 + int(m.group(2))
    if year * 12 + month < ts.year * 12 + ts.month + 1:
        return None
    if cvv is None or not re.fullmatch(r"[0-9]{3}", cvv):
        return None
    return {"name_on_card": as_text(b.get("nameOnCard")), "last_four": number[-4:], "expire_month": month,
            "expire_year": year, "card_type": as_text(b.get("cardType"))}


def cards(card_rows, command_rows):
    import datetime as _dt
    live = {p["paymentID"]: dict(p) for p in card_rows}
    top = max(live)
    for c in distinct_commands(command_rows, {"card.add", "card.edit", "card.default"}):
        b = body(c)
        ts = c["ts"].astimezone(_dt.timezone.utc)
        wants_default = b is not None and (as_text(b.get("setDefault")) or "").strip().lower() == "true"
        if c["op"] == "card.add":
            f = _card(b, ts)
            if f is None or c["actor"] is None:
                continue
            top += 1
            live[top] = {"userID": c["actor"], **f, "is_default": False}
            target = top
        else:
            try:
                pid = int(c["target"].strip())
            except (AttributeError, ValueError):
                continue
            card = live.get(pid)
            if card is None or card["userID"] != c["actor"]:
                continue
            if c["op"] == "card.edit":
                f = _card(b, ts)
                if f is None:
                    continue
                card.update(f)
            else:
                wants_default = True
            target = pid
        if wants_default:
            for other in live.values():
                if other["userID"] == live[target]["userID"]:
                    other["is_default"] = False
            live[target]["is_default"] = True
    return live


def model_jobs(job_rows, command_rows):
    jobs = {j["id"]: dict(j) for j in job_rows}
    touched = set()
    for c in distinct_commands(command_rows, {"job.result"}):
        try:
            jid = int(c["target"].strip())
        except (AttributeError, ValueError):
            continue
        j = jobs.get(jid)
        if j is None or j["status"] in ("ready", "failed"):
            continue
        b = body(c) or {}
        j["attempts"] += 1
        touched.add(jid)
        if _nonblank(b.get("glb_url")) or _nonblank(b.get("obj_url")):
            j["status"], j["error"], j["finished_at"] = "ready", None, c["ts"]
        else:
            j["error"] = as_text(b.get("error")) if b.get("error") is not None else "AI did not return model URLs"
            if j["attempts"] >= 3:
                j["status"], j["finished_at"] = "failed", c["ts"]
            else:
                j["status"], j["picked_at"] = "queued", None
    return {k: jobs[k] for k in touched}


def product_creates(product_rows, command_rows):
    import base64
    top = max([int(m.group(1)) for p in product_rows if (m := re.fullmatch(r"PRD([0-9]+)", p["productID"] or ""))]
              or [0])
    out = {}
    for c in distinct_commands(command_rows, {"product.create"}):
        b = body(c)
        if b is None:
            out[c["seq"]] = ("bad_body", None)
            continue
        if any(b.get(f) is None for f in ("name", "description", "price", "stock")):
            out[c["seq"]] = ("missing_field", None)
            continue
        pics = b.get("picture")
        if not isinstance(pics, list) or not 1 <= len(pics) <= 4:
            out[c["seq"]] = ("bad_pictures", None)
            continue
        if positive_amount(b.get("price")) is None:
            out[c["seq"]] = ("bad_price", None)
            continue
        if non_negative_int(b.get("stock")) is None:
            out[c["seq"]] = ("bad_stock", None)
            continue
        ok = True
        for p in pics:
            m = re.fullmatch(r"data:([^;,]+);base64,(.+)", p) if isinstance(p, str) else None
            if not m:
                ok = False
                break
            try:
                base64.b64decode(m.group(2), validate=True)
            except ValueError:
                ok = False
                break
        if not ok:
            out[c["seq"]] = ("bad_image", None)
            continue
        top += 1
        out[c["seq"]] = (None, "PRD%03d" % top)
    return out


def accounts(user_rows, supplier_rows, command_rows):
    tables = {"user": {u["userID"]: dict(u) for u in user_rows},
              "supplier": {s["supplierID"]: dict(s) for s in supplier_rows}}
    prefix = {"user": "USR", "supplier": "SUP"}
    tops = {k: max([int(m.group(1)) for i in t if (m := re.fullmatch(prefix[k] + r"([0-9]+)", i or ""))] or [0])
            for k, t in tables.items()}
    out = {}
    for c in distinct_commands(command_rows, {"user.register", "user.edit", "supplier.register", "supplier.edit"}):
        kind, action = c["op"].split(".")
        t = tables[kind]
        b = body(c)
        if kind == "user":
            req = ("email", "first_name", "last_name", "phone", "address") if action == "register" else (
                "first_name", "last_name")
        else:
            req = ("email", "name", "phone") if action == "register" else ("name", "phone")
        if action == "edit" and c["actor"] not in t:
            out[c["seq"]] = (None, "not_found")
            continue
        if b is None or not all(_nonblank(b.get(f)) for f in req):
            out[c["seq"]] = (None, "missing_field")
            continue
        if kind == "user":
            name = ((as_text(b.get("first_name")) or "") + " " + (as_text(b.get("last_name")) or "")).strip()
        else:
            name = as_text(b.get("name"))
        phone = as_text(b.get("phone"))
        me = c["actor"] if action == "edit" else None
        if action == "register":
            email = as_text(b.get("email")).strip().lower()
            if any((a.get("email") or "").strip().lower() == email for a in t.values()):
                out[c["seq"]] = (None, "email_taken")
                continue
        if phone not in (None, "") and any(k != me and a.get("phone") == phone for k, a in t.items()):
            out[c["seq"]] = (None, "phone_taken")
            continue
        if action == "register":
            tops[kind] += 1
            key = "%s%03d" % (prefix[kind], tops[kind])
            t[key] = {"email": as_text(b.get("email")).strip(), "name": name, "phone": phone}
            out[c["seq"]] = (key, None)
        else:
            t[me]["name"], t[me]["phone"] = name, phone
            out[c["seq"]] = (me, None)
    return out


def settlement(request_rows, product_rows, command_rows):
    orders = {}
    for r in request_rows:
        try:
            v = json.loads(r["products"]) if r["products"] is not None else None
        except ValueError:
            v = None
        if isinstance(v, list) and (r["products"] or "").strip().startswith("["):
            orders[r["orderID"]] = {"status": r["status"], "lines": [e if isinstance(e, dict) else {} for e in v]}
    stock = {p["productID"].upper(): p["stock"] for p in product_rows}
    out = {}
    for c in distinct_commands(command_rows, {"order.decide"}):
        b = body(c) or {}
        t = (as_text(b.get("status")) or "").strip()
        status = t[:1].upper() + t[1:].lower()
        try:
            oid = int(c["target"].strip())
        except (AttributeError, ValueError):
            oid = None
        if status not in ("Pending", "Accepted", "Rejected"):
            out[c["seq"]] = "bad_status"
            continue
        o = orders.get(oid)
        mine = [l for l in o["lines"] if as_text(l.get("supplierID")) == c["actor"]] if o else []
        if not o or not mine:
            out[c["seq"]] = "not_found"
            continue
        if o["status"] != "Pending":
            out[c["seq"]] = "processed"
            continue
        if status == "Accepted":
            need = {}
            for l in mine:
                pid = (as_text(l.get("productID")) or "").strip().upper()
                if pid in stock:
                    q = l.get("quantity")
                    need[pid] = need.get(pid, 0) + (int(q) if q is not None else 0)
            if any(stock[p] is None or stock[p] < n for p, n in need.items()):
                out[c["seq"]] = "short_stock"
                continue
            for p, n in need.items():
                stock[p] -= n
        o["status"] = status
        out[c["seq"]] = None
    return out, stock


def throttle(candidates, history, hour=dt.timedelta(hours=1)):
    """candidates: (key, t, order, position); history: (key, t). Returns emitted (key, t)."""
    last = {}
    events = [(t, 0, 0, 0, k) for k, t in history] + [(t, 1, o, p, k) for k, t, o, p in candidates]
    emitted = []
    for t, is_cand, _, _, k in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3])):
        if not is_cand:
            last[k] = t
        elif k not in last or t - last[k] > hour:
            emitted.append((k, t))
            last[k] = t
    return emitted


def order_flow(cart_rows, product_rows, request_rows, command_rows):
    """Checkouts place orders from the carts they read; decisions then settle old and new orders.

    Returns {orderID: final status} for orders placed by checkouts.
    """
    _, _, reads = carts(cart_rows, command_rows, checkouts_reset=True)
    products = {p["productID"]: p for p in product_rows}
    top = max(r["orderID"] for r in request_rows)
    placed, created_at_seq = [], {}
    checkouts = {c["seq"]: c for c in distinct_commands(command_rows, {"checkout.submit"})}
    for seq in sorted(reads):
        items = reads[seq]
        if not items:
            continue
        firsts = {}
        for p, q in items:
            firsts.setdefault(p, q)
        lines = [{"productID": p, "product_name": products[p]["name"], "supplierID": products[p]["supplierID"],
                  "price": str(products[p]["price"]), "quantity": q} for p, q in firsts.items() if p in products]
        top += 1
        placed.append({"orderID": top, "userID": checkouts[seq]["actor"], "products": json.dumps(lines),
                       "total_price": None, "status": "Pending", "created_at": checkouts[seq]["ts"]})
        created_at_seq[top] = seq
    decisions = [c for c in distinct_commands(command_rows, {"order.decide"})]
    visible = []
    for c in decisions:
        try:
            oid = int(c["target"].strip())
        except (AttributeError, ValueError):
            oid = None
        if oid in created_at_seq and c["seq"] < created_at_seq[oid]:
            c = dict(c, target="unplaced")
        visible.append(c)
    outcome, _ = settlement(request_rows + placed, product_rows, visible)
    status = {o["orderID"]: "Pending" for o in placed}
    for c in distinct_commands(visible, {"order.decide"}):
        if outcome.get(c["seq"]) is None and c["target"] != "unplaced":
            oid = int(c["target"].strip())
            b = body(c) or {}
            t = (as_text(b.get("status")) or "").strip()
            if oid in status:
                status[oid] = t[:1].upper() + t[1:].lower()
    return status
