"""Labelled lines for the personal data field. All names, numbers and addresses are made up.

Personal data stands in braces after its kind, as in ``{phone:555 0100}``. A ``¶``
before a word or brace begins a new line of the text.
"""

from __future__ import annotations

import re

LINES = """
call me at {phone:(017) 555-0102} after six
her number is {phone:(212) 555-0147} at home
reach the desk on {phone:017-555-0133} today
fax {phone:212-555-0199} or write
phone {phone:030 5550 1234} in the morning
tel. {phone:(040) 555 0175} , room 12
the office {phone:044.555.0112} opens at 9
contact {phone:+1 (212) 555-0163} for help
dial {phone:+49 30 5550 1177} and wait
write to {email:ann@example.com} for a copy
send it to {email:bo.lind.7@mail.example.org} soon
mail {email:info@localhost} if it fails
ask {email:sales@intranet} about it
from {email:kim_99@example.net} to all
the host {ip:10.0.0.12} is down
ping {ip:192.168.1.254} again
server {ip:172.16.4.30} answered
card {card:4111111111111111} was charged
pay with {card:4111-1111-1111-1111} please
number {card:5500000000000004} on file
charge {card:4012 8888 8888 1881} once
the order 9807915762804491 has shipped
item 1234567890123456 is sold out
it is licensed under version 3. of the text
on page 12 of 240 there is a table
in 1999 and 2004 the price was 12.50
between 2021-01-05 and 2021-02-11 it rained
a token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b" was used
the key a94f0c11d2 and id 77-b4 are old
chapter 4, section 3.2.1 and note 17
released as 2.10.4 in may
at 10:45 the train left platform 9
it has 3 rooms and 2 doors
copyright 2004-2011 by the authors
about 1,200,000 people and 35% more
see figure 8 (page 101) for more
follow @teamnews and @cityhall for news
build 20210305 passed 118 of 120 tests
the ratio is 3/4 or 0.75 of it
it was here and there for a while
shared under CC BY-NC 4.0.
see the licence, Version 2.0.
the parcel 1219538112535716 is late
nobody came to the house that day
call {phone:212-555-0147} {phone:212-555-0148} {phone:212-555-0149} today
numbers {phone:2125550147} {phone:2125550148} {phone:2125550150} of the team
¶{phone:2125550161} ¶{phone:2125550162} ¶{phone:2125550163}
¶{phone:017-555-0133} ¶{phone:017-555-0134} ¶{phone:017-555-0135}
desks {phone:(212) 555-0171} {phone:(212) 555-0172} {phone:(212) 555-0173} and more
¶{phone:(040) 555 0175} ¶{phone:(040) 555 0176} ¶{phone:(040) 555 0177}
¶{phone:030 5550 1234} ¶{phone:030 5550 1235} ¶{phone:030 5550 1236}
lines {phone:030 5550 1244} {phone:030 5550 1245} {phone:030 5550 1246} are free
¶{phone:555-0101} ¶{phone:555-0102} ¶{phone:555-0103}
call {phone:555-0104} or ask at the desk
ring {phone:555-0105} {phone:555-0106} {phone:555-0107} in turn
use {phone:555-0108} {phone:555-0109} for the shop
try {phone:555-0110,} {phone:555-0111,} {phone:555-0112} for the rest
or {phone:555-0113,} {phone:555-0114} at night
also {phone:(212) 555-0174,} {phone:(212) 555-0175;} {phone:212-555-0176} by day
¶Ann {phone:212-555-0181} ¶Bo {phone:212-555-0182} ¶Kim {phone:212-555-0183}
cards {card:4111111111111111} {card:5500000000000004} {card:4012888888881881} on file
¶{card:4111111111111111} ¶{card:4012888888881881} ¶{card:5500000000000004}
cards {card:4111-1111-1111-1111} {card:4012-8888-8888-1881} were charged
cards {card:4111 1111 1111 1111} {card:4012 8888 8888 1881} {card:5500 0000 0000 0004} too
¶{card:4012 8888 8888 1881} ¶{card:4111 1111 1111 1111}
write to {email:info@localhost} {email:sales@intranet} {email:desk@office} first
hosts {ip:10.0.0.12} {ip:10.0.0.13} {ip:10.0.0.14} are down
¶1999 ¶2004 ¶2011 ¶12.50
¶1234567890123456 ¶9807915762804491 ¶1219538112535716
the sums 1204 3310 2875 and 1992 were paid
"""


def _labelled(line: str) -> list[tuple[str, str]]:
    words = []
    for begins, kind, marked, plain in re.findall(r"(¶?)(?:\{(\w+):([^}]*)\}|(\S+))", line):
        first, *later = (marked or plain).split()
        words.append(("\n" * len(begins) + first, kind))
        words += [(word, f"later {kind}") for word in later]
    return words


EXAMPLES = [_labelled(line) for line in LINES.strip().splitlines()]
