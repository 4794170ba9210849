"""Brute-force serial models: the request log applied one request at a time.

These are deliberately plain Python loops over small inputs, used only to
check the set-based Spark jobs.
"""

from __future__ import annotations

import json

from shopspark.functions.text import JS_WHITESPACE
from decimal import ROUND_FLOOR, Decimal


def parse_body(body):
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def edit_book(r, body, books, stock):
    """Apply one PUT or DELETE of /api/books/<id> to ``books`` and ``stock``, unless it is refused."""
    book_id = int(r["path"].rsplit("/", 1)[1])
    if r["actor_role"] != "admin" or r["actor_id"] is None or book_id not in books:
        return
    if r["method"] == "DELETE":
        books[book_id] = (False, *books[book_id][1:])
        return
    if body is None or any(k in body and body[k] is None for k in ("title", "author", "price", "stock", "is_active")):
        return
    active, first_stock, price = books[book_id]
    if "price" in body:
        price = Decimal(str(body["price"])).quantize(Decimal("0.01"))
    books[book_id] = (body.get("is_active", active), first_stock, price)
    stock[book_id] = body.get("stock", stock[book_id])


def serial_checkout(requests, books, users, promos):
    """requests: dicts seq, ts, actor_id, body (POST /api/orders, any order).
    books: id -> (is_active, stock, price). users: set of ids, or for each id the request that signed the user up.
    promos: code -> (discount_pct, valid_until, max_uses, used_count, is_active).
    Edits and removals of books among the requests take effect as they come.
    Returns seq -> (verdict, book_id, total), and the stock left."""
    stock = {b: s for b, (active, s, price) in books.items()}
    books, out = dict(books), {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        body = parse_body(r["body"])
        if r["method"] != "POST":
            edit_book(r, body, books, stock)
            continue
        if r["actor_id"] is None:
            out[r["seq"]] = ("unauthenticated", None, None)
            continue
        if body is None:
            out[r["seq"]] = ("malformed", None, None)
            continue
        items = body.get("items")
        if not isinstance(items, list) or not items:
            out[r["seq"]] = ("empty", None, None)
            continue
        if any(not isinstance(it, dict) or not _is_int(it.get("quantity")) or it["quantity"] < 1
               for it in items):
            out[r["seq"]] = ("bad_quantity", None, None)
            continue
        if r["actor_id"] not in users or (isinstance(users, dict) and users[r["actor_id"]] >= r["seq"]):
            out[r["seq"]] = ("unknown_user", None, None)
            continue
        verdict = None
        for it in items:
            b = it.get("book_id")
            if not _is_int(b) or b not in books or not books[b][0]:
                verdict = ("unavailable", b if _is_int(b) else None, None)
                break
            if it["quantity"] > stock[b]:
                verdict = ("short", b, None)
                break
        if verdict:
            out[r["seq"]] = verdict
            continue
        subtotal = Decimal(0)
        for it in items:
            stock[it["book_id"]] -= it["quantity"]
            subtotal += books[it["book_id"]][2] * it["quantity"]
        discount = Decimal(0)
        code = body.get("promo_code")
        if isinstance(code, str) and code in promos:
            pct, until, max_uses, used, active = promos[code]
            if active and (until is None or until >= r["ts"].date()) and \
                    (max_uses is None or used < max_uses):
                discount = (subtotal * pct / 100 + Decimal("0.5")).to_integral_value(ROUND_FLOOR)
        out[r["seq"]] = ("accepted", None, subtotal - discount)
    return out, stock


def serial_carts(stored, commands):
    """stored: (user, book) -> (quantity, added_at) from the lowest-id row.
    commands: dicts seq, ts, actor_id, method, path, body.
    Returns (user, book) -> (quantity, added_at) after the log."""
    state = dict(stored)
    for r in sorted(commands, key=lambda r: r["seq"]):
        user = r["actor_id"]
        if user is None:
            continue
        body = parse_body(r["body"]) if r["body"] is not None else {}
        if r["body"] is not None and body is None:
            continue
        if r["method"] == "POST" and r["path"] == "/api/cart":
            q = body.get("quantity", 1) if "quantity" in body else 1
            if not _is_int(q) or q < 1 or not _is_int(body.get("book_id")):
                continue
            key = (user, body["book_id"])
            if key in state:
                state[key] = (state[key][0] + q, state[key][1])
            else:
                state[key] = (q, r["ts"])
            continue
        parts = r["path"].split("/")
        if len(parts) != 4 or parts[2] != "cart" or not parts[3].isdigit():
            continue
        key = (user, int(parts[3]))
        if r["method"] == "PATCH":
            if "quantity" not in body:
                continue
            q = body["quantity"]
            if key not in state:
                continue
            if q is None or (isinstance(q, (int, float)) and not isinstance(q, bool) and q < 1):
                del state[key]
            else:
                state[key] = (int(q), state[key][1])
        elif r["method"] == "DELETE":
            state.pop(key, None)
    return state


_HEX = "0123456789abcdefABCDEF"
_JS_WS = JS_WHITESPACE


def _link_token(text):
    """The token of '/start <48 hex>' (any case of /start), else None."""
    text = text.strip(_JS_WS)
    if text[:6].lower() != "/start":
        return None
    rest = text[6:]
    stripped = rest.lstrip(_JS_WS)
    if stripped == rest or len(stripped) != 48 or any(c not in _HEX for c in stripped):
        return None
    return stripped


def serial_link_chats(users, log):
    """users: dicts of the users table; log: dicts of the request log.
    Returns (outcomes: update_id -> (chat_id, user_id, linked), users by id)."""
    import datetime as dt
    state = {u["id"]: dict(u) for u in users}
    active = {u["id"] for u in users if u["is_active"]}
    events = []
    seen = {}
    for r in sorted(log, key=lambda r: r["seq"]):
        body = parse_body(r["body"])
        if r["method"] == "POST" and r["path"] == "/api/profile/telegram-token":
            tok = body.get("token") if body else None
            if (r["actor_id"] is not None and isinstance(tok, str) and len(tok) == 48
                    and all(c in _HEX for c in tok) and r["actor_id"] in active):
                events.append(((r["ts"], 0, r["seq"]), "issue", r["actor_id"], tok))
        elif r["method"] == "DELETE" and r["path"] == "/api/profile/telegram":
            if r["actor_id"] is not None:
                events.append(((r["ts"], 1, r["seq"]), "unlink", r["actor_id"], None))
        elif r["method"] == "POST" and r["path"] == "/api/telegram/webhook":
            if not body or not _is_int(body.get("update_id")) or body["update_id"] in seen:
                continue
            seen[body["update_id"]] = True
            msg = body.get("message") if isinstance(body.get("message"), dict) else {}
            chat = msg.get("chat") if isinstance(msg.get("chat"), dict) else {}
            chat_id = chat.get("id") if _is_int(chat.get("id")) else None
            text = msg.get("text") if isinstance(msg.get("text"), str) else None
            token = _link_token(text) if text is not None else None
            if chat_id is not None and token is not None:
                events.append(((r["ts"], 1, r["seq"]), "attempt", (body["update_id"], chat_id), token))
    outcomes = {}
    life = dt.timedelta(minutes=30)
    for key, kind, who, token in sorted(events, key=lambda e: e[0]):
        ts = key[0]
        if kind == "issue":
            if who in state:
                state[who]["telegram_link_token"] = token
                state[who]["telegram_link_expires_at"] = ts + life
        elif kind == "unlink":
            if who in state:
                for c in ("telegram_chat_id", "telegram_link_token", "telegram_link_expires_at"):
                    state[who][c] = None
        else:
            update_id, chat_id = who
            for u in state.values():
                if u["telegram_chat_id"] == chat_id:
                    u["telegram_chat_id"] = None
            holders = [u for u in state.values() if u["id"] in active
                       and u["telegram_link_token"] == token
                       and u["telegram_link_expires_at"] is not None
                       and u["telegram_link_expires_at"] > ts]
            if len(holders) == 1:
                h = holders[0]
                h["telegram_chat_id"] = chat_id
                h["telegram_link_token"] = None
                h["telegram_link_expires_at"] = None
                outcomes[update_id] = (chat_id, h["id"], True)
            else:
                outcomes[update_id] = (chat_id, None, False)
    return outcomes, state


def serial_register(users, log):
    """Sign-ups one by one: returns seq -> reason (None when accepted)."""
    logins = {u["login"] for u in users}
    emails = {u["email"] for u in users}
    out = {}
    for r in sorted(log, key=lambda r: r["seq"]):
        if not (r["method"] == "POST" and r["path"] == "/api/auth/register"):
            continue
        body = parse_body(r["body"])
        if body is None:
            out[r["seq"]] = "malformed"
            continue
        body = body or {}
        login = body.get("login")
        email = body.get("email")
        login = login.strip(JS_WHITESPACE) if isinstance(login, str) else login
        email = email.strip(JS_WHITESPACE) if isinstance(email, str) else email
        pw = body.get("password_hash")
        if not login or not email or not pw:
            out[r["seq"]] = "missing_fields"
            continue
        if login in logins or email in emails:
            out[r["seq"]] = "taken"
            continue
        logins.add(login)
        emails.add(email)
        out[r["seq"]] = None
    return out


ORDER_STATUSES = ("processing", "confirmed", "shipping", "delivered", "cancelled")


def _path_id(path, prefix, numeric=True):
    if not path.startswith(prefix):
        return None
    rest = path[len(prefix):]
    if "/" in rest or not rest:
        return None
    if numeric:
        return int(rest) if rest.isdigit() else None
    return rest


def _route(log, method, path):
    return [r for r in sorted(log, key=lambda r: r["seq"])
            if r["method"] == method and r["path"] == path]


def _trim(v):
    return v.strip(JS_WHITESPACE) if isinstance(v, str) else ("" if v is None else str(v))


def serial_update_profiles(users, log):
    """Returns (rejects seq->reason, users by id)."""
    state = {u["id"]: dict(u) for u in users}
    rejects = {}
    for r in _route(log, "PUT", "/api/profile"):
        body = parse_body(r["body"])
        if r["actor_id"] is None:
            rejects[r["seq"]] = "unauthenticated"
            continue
        if body is None:
            rejects[r["seq"]] = "malformed"
            continue
        body = body or {}
        u = next((x for x in users if x["id"] == r["actor_id"] and x["is_active"]), None)
        if u is None:
            rejects[r["seq"]] = "not_found"
            continue
        email = _trim(body.get("email")).lower()
        if email == "":
            rejects[r["seq"]] = "missing_email"
            continue
        if any(x["email"] == email and x["id"] != r["actor_id"] for x in users):
            rejects[r["seq"]] = "taken"
            continue
        s = state[r["actor_id"]]
        s.update(first_name=_trim(body.get("first_name")), last_name=_trim(body.get("last_name")),
                 email=email, phone=_trim(body.get("phone")), updated_at=r["ts"])
    return rejects, state


def serial_patch_users(users, log):
    state = {u["id"]: dict(u) for u in users}
    rejects = {}
    for r in sorted(log, key=lambda r: r["seq"]):
        if r["method"] != "PUT":
            continue
        target = _path_id(r["path"], "/api/users/", numeric=False)
        if target is None:
            continue
        body = parse_body(r["body"])
        if r["actor_id"] is None:
            rejects[r["seq"]] = "unauthenticated"
        elif r["actor_role"] != "admin":
            rejects[r["seq"]] = "forbidden"
        elif body is None:
            rejects[r["seq"]] = "malformed"
        else:
            body = body or {}
            fields = [f for f in ("first_name", "last_name", "email", "role", "is_active") if f in body]
            pw = body.get("password_hash")
            if not fields and not (isinstance(pw, str) and pw):
                rejects[r["seq"]] = "empty_patch"
            elif ("role" in body and body["role"] not in ("user", "admin")) or \
                    ("is_active" in body and body["is_active"] is None):
                rejects[r["seq"]] = "bad_value"
            elif target not in state:
                rejects[r["seq"]] = "not_found"
            else:
                s = state[target]
                for f in fields:
                    s[f] = body[f]
                if isinstance(pw, str) and pw:
                    s["password_hash"] = pw
                s["updated_at"] = r["ts"]
    return rejects, state


def serial_moderate(reviews, log):
    state = {}
    for rv in reviews:
        state.setdefault(rv["id"], []).append(dict(rv))
    rejects = {}
    for r in sorted(log, key=lambda r: r["seq"]):
        if r["method"] != "PATCH":
            continue
        rid = _path_id(r["path"], "/api/reviews/")
        if rid is None:
            continue
        body = parse_body(r["body"])
        if r["actor_id"] is None:
            rejects[r["seq"]] = "unauthenticated"
        elif r["actor_role"] != "admin":
            rejects[r["seq"]] = "forbidden"
        elif body is None:
            rejects[r["seq"]] = "malformed"
        elif (body or {}).get("status") not in ("pending", "approved", "hidden"):
            rejects[r["seq"]] = "bad_status"
        elif rid not in state:
            rejects[r["seq"]] = "not_found"
        else:
            for rv in state[rid]:
                rv["status"] = body["status"]
    return rejects, [rv for rows in state.values() for rv in rows]


def serial_cart_set(cart, log):
    rows = [dict(c) for c in cart]
    rejects = {}
    for r in sorted(log, key=lambda r: r["seq"]):
        if r["method"] != "PATCH":
            continue
        book = _path_id(r["path"], "/api/cart/")
        if book is None:
            continue
        body = parse_body(r["body"])
        if r["actor_id"] is None:
            rejects[r["seq"]] = "unauthenticated"
            continue
        if body is None:
            rejects[r["seq"]] = "malformed"
            continue
        body = body or {}
        if "quantity" not in body:
            rejects[r["seq"]] = "missing_quantity"
            continue
        q = body["quantity"]
        mine = [c for c in rows if c["user_id"] == r["actor_id"] and c["book_id"] == book]
        if q is None or (isinstance(q, (int, float)) and not isinstance(q, bool) and q < 1):
            rows = [c for c in rows if c not in mine]
        else:
            for c in mine:
                c["quantity"] = q
    return rejects, rows


def serial_favorites(log):
    """favorites_apply: (user, book) -> added_at."""
    state = {}
    for r in sorted(log, key=lambda r: r["seq"]):
        if r["actor_id"] is None:
            continue
        if r["method"] == "POST" and r["path"] == "/api/favorites":
            body = parse_body(r["body"])
            if not body or not _is_int(body.get("book_id")):
                continue
            state.setdefault((r["actor_id"], body["book_id"]), r["ts"])
        elif r["method"] == "DELETE":
            book = _path_id(r["path"], "/api/favorites/")
            if book is not None:
                state.pop((r["actor_id"], book), None)
    return state


def serial_token_issues(users, log):
    state = {u["id"]: dict(u) for u in users}
    active = {u["id"] for u in users if u["is_active"]}
    rejects = {}
    import datetime as dt
    for r in _route(log, "POST", "/api/profile/telegram-token"):
        body = parse_body(r["body"])
        tok = (body or {}).get("token")
        if r["actor_id"] is None:
            rejects[r["seq"]] = "unauthenticated"
        elif body is None or not isinstance(tok, str) or len(tok) != 48 or \
                any(c not in _HEX for c in tok):
            rejects[r["seq"]] = "malformed"
        elif r["actor_id"] not in active:
            rejects[r["seq"]] = "not_found"
        else:
            s = state[r["actor_id"]]
            s.update(telegram_link_token=tok,
                     telegram_link_expires_at=r["ts"] + dt.timedelta(minutes=30), updated_at=r["ts"])
    return rejects, state


def serial_account_replay(users, log):
    """All account commands and link attempts one at a time in seq order.
    Returns (rejects seq -> reason, final users by id)."""
    import datetime as dt
    state = {u["id"]: dict(u) for u in users}
    rejects = {}
    seen_updates = set()
    trim = lambda v: v.strip(JS_WHITESPACE) if isinstance(v, str) else v
    for r in sorted(log, key=lambda r: r["seq"]):
        m, p, seq, ts, actor = r["method"], r["path"], r["seq"], r["ts"], r["actor_id"]
        body = parse_body(r["body"])
        bad_body = body is None
        b = body or {}

        def active(uid):
            return uid in state and state[uid]["is_active"]

        if m == "POST" and p == "/api/auth/register":
            login, email, pw = trim(b.get("login")), trim(b.get("email")), b.get("password_hash")
            if bad_body:
                rejects[seq] = "malformed"
            elif not login or not email or not pw:
                rejects[seq] = "missing_fields"
            elif any(u["login"] == login for u in state.values()) or \
                    any(u["email"] == email for u in state.values()):
                rejects[seq] = "taken"
            else:
                text = lambda k: "" if b.get(k) is None else b.get(k)
                state[b.get("user_id")] = dict(
                    id=b.get("user_id"), login=login, email=email, password_hash=pw,
                    first_name=text("first_name"), last_name=text("last_name"), phone=text("phone"),
                    telegram_chat_id=None, telegram_link_token=None, telegram_link_expires_at=None,
                    role="user", is_active=True, created_at=ts, updated_at=ts)
        elif m == "PUT" and p == "/api/profile":
            email = _trim(b.get("email")).lower()
            if actor is None:
                rejects[seq] = "unauthenticated"
            elif bad_body:
                rejects[seq] = "malformed"
            elif not active(actor):
                rejects[seq] = "not_found"
            elif email == "":
                rejects[seq] = "missing_email"
            elif any(u["email"] == email and u["id"] != actor for u in state.values()):
                rejects[seq] = "taken"
            else:
                state[actor].update(first_name=_trim(b.get("first_name")),
                                    last_name=_trim(b.get("last_name")), email=email,
                                    phone=_trim(b.get("phone")), updated_at=ts)
        elif m == "PUT" and _path_id(p, "/api/users/", numeric=False) is not None:
            target = _path_id(p, "/api/users/", numeric=False)
            fields = [f for f in ("first_name", "last_name", "email", "role", "is_active") if f in b]
            pw = b.get("password_hash")
            if actor is None:
                rejects[seq] = "unauthenticated"
            elif r["actor_role"] != "admin":
                rejects[seq] = "forbidden"
            elif bad_body:
                rejects[seq] = "malformed"
            elif not fields and not (isinstance(pw, str) and pw):
                rejects[seq] = "empty_patch"
            elif ("role" in b and b["role"] not in ("user", "admin")) or \
                    ("is_active" in b and b["is_active"] is None):
                rejects[seq] = "bad_value"
            elif target not in state:
                rejects[seq] = "not_found"
            else:
                for f in fields:
                    state[target][f] = b[f]
                if isinstance(pw, str) and pw:
                    state[target]["password_hash"] = pw
                state[target]["updated_at"] = ts
        elif m == "DELETE" and _path_id(p, "/api/users/", numeric=False) is not None:
            target = _path_id(p, "/api/users/", numeric=False)
            if actor is None:
                rejects[seq] = "unauthenticated"
            elif r["actor_role"] != "admin":
                rejects[seq] = "forbidden"
            elif target in state:
                state[target].update(is_active=False, updated_at=ts)
        elif m == "POST" and p == "/api/profile/telegram-token":
            tok = b.get("token")
            if actor is None:
                rejects[seq] = "unauthenticated"
            elif body is None or not isinstance(tok, str) or len(tok) != 48 or \
                    any(c not in _HEX for c in tok):
                rejects[seq] = "malformed"
            elif not active(actor):
                rejects[seq] = "not_found"
            else:
                state[actor].update(telegram_link_token=tok, updated_at=ts,
                                    telegram_link_expires_at=ts + dt.timedelta(minutes=30))
        elif m == "DELETE" and p == "/api/profile/telegram":
            if actor is None:
                rejects[seq] = "unauthenticated"
            elif actor in state:
                state[actor].update(telegram_chat_id=None, telegram_link_token=None,
                                    telegram_link_expires_at=None, updated_at=ts)
        elif m == "POST" and p == "/api/telegram/webhook":
            if not body or not _is_int(body.get("update_id")) or body["update_id"] in seen_updates:
                continue
            seen_updates.add(body["update_id"])
            msg = body.get("message") if isinstance(body.get("message"), dict) else {}
            chat = msg.get("chat") if isinstance(msg.get("chat"), dict) else {}
            chat_id = chat.get("id") if _is_int(chat.get("id")) else None
            text = msg.get("text") if isinstance(msg.get("text"), str) else None
            token = _link_token(text) if text is not None else None
            if chat_id is None or token is None:
                continue
            for u in state.values():
                if u["telegram_chat_id"] == chat_id:
                    u["telegram_chat_id"] = None
            holders = [u for u in state.values() if u["is_active"]
                       and u["telegram_link_token"] == token
                       and u["telegram_link_expires_at"] is not None
                       and u["telegram_link_expires_at"] > ts]
            if len(holders) == 1:
                holders[0].update(telegram_chat_id=chat_id, telegram_link_token=None,
                                  telegram_link_expires_at=None, updated_at=ts)
    return rejects, state


def serial_refusals(users, log, books, orders, reviews, promos):
    """Every refused request, judged by the state of the shop when it came: seq -> (route, reason).
    ``books`` and ``promos`` as in serial_checkout; ``orders`` and ``reviews`` are sets of ids."""
    found, _ = serial_account_replay(users, log)
    sales = [r for r in log if (r["method"], r["path"]) == ("POST", "/api/orders")
             or (r["method"] in ("PUT", "DELETE") and r["path"].startswith("/api/books/"))]
    since = {u["id"]: -1 for u in users}
    for r in log:
        if r["path"] == "/api/auth/register" and r["seq"] not in found:
            since.setdefault(parse_body(r["body"])["user_id"], r["seq"])
    everyone = serial_checkout(sales, books, since, promos)[0]
    found |= {seq: verdict for seq, (verdict, *_) in everyone.items() if verdict != "accepted"}
    reviews = set(reviews)
    routes = {}
    for r in sorted(log, key=lambda r: r["seq"]):
        parts = r["path"].split("/")
        named = parts[-1] if parts[-1].isdigit() or len(parts[-1]) == 36 else None
        route = routes[r["seq"]] = f"{r['method']} {r['path'] if named is None else '/'.join([*parts[:-1], ':id'])}"
        body, reason = parse_body(r["body"]), None
        admin, known = r["actor_role"] == "admin", since.get(r["actor_id"], r["seq"]) < r["seq"]
        if route in ("POST /api/cart", "POST /api/favorites", "POST /api/history", "POST /api/reviews"):
            amount, rating = (body or {}).get("quantity", 1), (body or {}).get("rating")
            number = isinstance(rating, (int, float)) and not isinstance(rating, bool)
            reason = ("malformed" if body is None else
                      "bad_quantity" if route == "POST /api/cart" and (not _is_int(amount) or amount < 1) else
                      "bad_rating" if route == "POST /api/reviews" and not (number and 1 <= rating <= 5) else
                      "unknown_user" if not known else "unknown_book" if body.get("book_id") not in books else None)
        elif route == "PATCH /api/cart/:id":
            reason = "malformed" if body is None else None if "quantity" in body else "missing_quantity"
        elif route in ("DELETE /api/cart/:id", "DELETE /api/favorites/:id"):
            pass
        elif route == "PATCH /api/reviews/:id":
            reason = ("forbidden" if not admin else "malformed" if body is None else
                      "bad_status" if body.get("status") not in ("pending", "approved", "hidden") else
                      None if int(named) in reviews else "not_found")
        elif route == "DELETE /api/reviews/:id":
            reason = None if admin else "forbidden"
            if admin and r["actor_id"] is not None:
                reviews.discard(int(named))
        elif route == "PATCH /api/orders/:id":
            status = (body or {}).get("status") or None
            reason = ("forbidden" if not admin else "malformed" if body is None else
                      "not_found" if int(named) not in orders else
                      "bad_status" if status not in (None, "processing", "confirmed", "shipping", "delivered", "cancelled") else None)
        elif route in ("POST /api/books", "PUT /api/books/:id", "DELETE /api/books/:id"):
            needed = ("title", "author", "price")
            reason = ("forbidden" if not admin else None if route.startswith("DELETE") else "malformed" if body is None else
                      ("missing_fields" if any(body.get(k) is None for k in needed) else None) if named is None else
                      "empty_patch" if not BOOK_FIELDS & set(body) else
                      "bad_value" if any(k in body and body[k] is None for k in (*needed, "stock", "is_active")) else
                      None if int(named) in books else "not_found")
        else:
            continue
        if r["actor_id"] is None:
            reason = "unauthenticated"
        if reason:
            found[r["seq"]] = reason
    return {seq: (routes[seq], reason) for seq, reason in found.items()}


BOOK_FIELDS = {"title", "author", "genre_id", "publisher_id", "cover_type_id", "literature_type_id", "year_published", "pages",
               "weight_g", "dimensions", "price", "old_price", "stock", "isbn", "cover_url", "description", "tag_new",
               "tag_popular", "is_active"}
