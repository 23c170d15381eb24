"""The small labelled table from which the shape model of ``private_data`` learns.

All lines are made up. Personal data stands in brackets after its kind.
"""

LABELLED_LINES = """
please call [phone (319) 555-0132] before noon
you can ring [phone (208) 555-0177] or write to us
our office number is [phone 319-555-0144], ask for the manager
reach the desk at [phone 207-555-0101] on working days
phone [phone 312.555.0188] for help with the order
the new number [phone 0171 5550199] works from abroad
from Berlin dial [phone 030 5550123] and wait
mobile [phone +49 171 5550188] after six
call [phone +1 (988) 555-0185] or [phone +1 (456) 555-0186] today
Tel. [phone (415) 555-0119], second floor
fax [phone 415-555-0120]
text me on [phone 06 55 50 12 34] tonight
write to [email anna.b@mail.example.com] for details
mail [email ops@intranet] when the job fails
contact [email j.doe42@mail5.example.com], she will answer
Send it to [email sales@example.org].
the address [email root@localhost] is not read
ask [email info@example.net] or the shop
her card [card 4929 1234 5678 9012] was charged twice
paid with [card 5500-0000-0000-0004] last week
card number [card 4556737586899855] on file
the number [card 4111 1111 1111 1111] is for tests
charged to [card 378282246310005] in May
request from [ip 192.168.10.24] was blocked
server [ip 10.20.30.40:8080] is down
connected to [ip 203.0.113.7], then lost
host [ip 198.51.100.23] sent the mail
in 2024 we sold 1,234 items for 5.99 each
since 1998 the shop has had 12 rooms
on 12/05/2024 at 10:30 the train left
the meeting of 2024-05-12 took 45 minutes
version 2.4.1 replaces 2.4.0 and 1.9
release 10.2 runs on Python 3.12
price 19.99 instead of 24.99, only 3 left
about 250,000 people and 3.5 million birds
chapter 7, pages 112-118, figure 3.2
ISBN 978-3-16-148410-0 in print
room 204, row 15, seat 22
a ratio of 16:9 or 4:3
order 4711 was sent on 3 May
it weighs 1.5 kg and costs 300
between 1990-1995 and 2001-2010
score 3-2 after 90 minutes
born 1967, died 2011
key = "[secret 9f86d081884c7d659a2feaa0c55ad015]"
token = "[secret 4be1c0ffee90d1c2a77a81b2c3d4e5f607182934]"
the secret = "[secret 7a81B2c3D4e5F60718293a4B5c6D7e8F]" is set
api_key = "[secret 0c55ad0159f86d081884c7d659a2feaac0ffee12]" in the file
password = "[secret 5d41402abc4b2a76b9719d91]" and user = "anna"
auth = "[secret 8f14e45fceea167a5a36dedd4bea2543]"!
ACCESS = "[secret AKEX12AB34CD56EF78909A0B1C2D3E4F]"
name = "table" and colour = "red"
size = "204" or width = "12"
x = 5 and total = 4711
token=ab12cd34ef56ab78
id AKEX12AB34CD56EF7890 expired
commit 4be1c0ffee90d1c2a7 fixed the build
hash 7a81b2c3d4e5f60718293a4b5c6d7e8f90a1b2c3 differs
file=3c90a1b2c3d4e5f607 was not found
sum=90ab12cd34ef56ab78cd90 and size=20431
etag "5d41402abc4b2a76b9719d911017c592" is stale
model XR500T2400B7K9 has 2 doors
part no. 44A-7731-09B is out of stock
session=8f14e45fceea167a5a36 ended at 11:45
The first line. The second line, and more.
She said (quietly) that it was late.
Et le soir, il est venu avec elle.
Der Zug ist heute nicht da, sagte er.
La casa es grande y el jardín también.
see @someone or @team for news
one + one = two
A - B - C / D
""".strip().split("\n")
