"""Edge-case rows for every input table, in schema column order. All data, including malformed records, is synthetic."""

from datetime import UTC, datetime, timedelta


def timestamp_at(seconds: float) -> datetime:
    return datetime(2025, 3, 10, tzinfo=UTC) + timedelta(seconds=seconds)


LONG_STRING = "x" * 20_000
LATER_TIMESTAMP = timestamp_at(10 * 86_400)
DATABASE_RESOURCE_ID = "/subscriptions/odd/groups/g/database"

SETTINGS = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    "{} trailing",
    "{}]",
    "{}{}",
    " \n{ }\t",
    '{"publicNetworkAccess":null,"isVirtualNetworkFilterEnabled":null}',
    '{"publicNetworkAccess":"enabled"}',
    '{"publicNetworkAccess":["Enabled"]}',
    '{"PublicNetworkAccess":"Disabled","inner":{"publicNetworkAccess":"Disabled"}}',
    '{"isVirtualNetworkFilterEnabled":"false"}',
    '{"isVirtualNetworkFilterEnabled":0,"ipRules":{"ipAddressOrRange":"192.0.2.1"}}',
    '{"isVirtualNetworkFilterEnabled":"true","ipRules":[null,7,"x",[],{"ipAddressOrRange":null}]}',
    '{"isVirtualNetworkFilterEnabled":true,"ipRules":[{"ipAddressOrRange":""}],"virtualNetworkRules":[{"id":0}]}',
    '{"ipRules":[{"ipAddressOrRange":"0.0.0.0/0"},{"ipAddressOrRange":"192.0.2.1"},{"ipAddressOrRange":5}]}',
    '{"ipRules":[{"ipAddressOrRange":"192.0.002.77/024"},{"ipAddressOrRange":"192.0.2.128/25"}]}',
    '{"ipRules":[{"ipAddressOrRange":"192.0.2.1\\n"},{"ipAddressOrRange":"192.0.2.256"},{"ipAddressOrRange":"1/33"}]}',
    '{"networkAcls":{"defaultAction":"Deny","virtualNetworkRules":[{},{"id":"subnet"}]}}',
    '{"networkAcls":[{"defaultAction":"Deny"}]}',
]

BODIES = [
    "",
    "[]",
    "{}",
    '{"label":"person"} trailing',
    '{"_isEdge":"true","_vertexId":"a%20b","_sink":"gone","_sinkPartition":"Ann"}',
    '{"_isEdge":true}',
    '{"_isEdge":true,"_vertexId":7,"_sink":null,"_sinkPartition":5,"label":["x"]}',
    '{"_isEdge":true,"_vertexId":"a%20b","_sink":"","label":"knows","weight":1.5,"a.b":{},"":null}',
    '{"_isEdge":true,"_vertexId":"gone","_sink":"gone","_sinkPartition":"Old"}',
    '{"_isEdge":true,"_vertexId":"%C3","_sink":"%zz"}',
    '{"_isEdge":true,"_vertexId":"a+%c3%a9","_sink":"a%20b","_sinkPartition":"Old"}',
    '{"entity":7,"age":41}',
    '{"label":"person","age":[{"id":"1","_value":"4%201"},{"_value":"9"}]}',
    '{"label":"person","age":[]}',
    '{"entity":"person","age":[{"_value":5}]}',
]

EDGE_CASE_ROWS = {
    "persons": [
        (None, None, None),
        ("", "", ""),
        ("a b", "Ann", "041"),
        ("a b", None, "35"),
        ("a b", "Ann", "041"),
        ("A B", "ann", "35\n"),
        ("a_b", "\U0001f600", "121"),
        ("a", "\uffff", "30"),
        ("d", None, "45"),
        ("a_b_c_d", "\uffff", None),
        ("*~+%7E", LONG_STRING, "４１"),
        (LONG_STRING, "Velmo", "0"),
    ],
    "relations": [
        (None, None, None),
        ("", "", ""),
        ("a b", "a b", "knows"),
        ("a b", "", "knows"),
        ("", "a b", "knows"),
        ("a_b", "d", "c"),
        ("a", "d", "b_c"),
        ("a", "d", None),
        ("a", "d", "knows"),
        ("d", "a", None),
        (" D ", "A b", "follows"),
        ("nobody", "nobody", "follows"),
        ("*~+%7E", LONG_STRING, "follows"),
        ("a", None, "knows"),
    ],
    "raw_files": [
        ("person", timestamp_at(0), 'id,age\n"top",1'),
        (
            "_hidden/.also/person.txt",
            timestamp_at(0),
            '\n\r\nname,id,ID\r\n"",h1,H1\r\n,"h\\"2\\\\",\nname,id,ID\n \nx,y,z\r',
        ),
        (
            "o:d [d]*{1}/100% #?=é/relation.gz",
            LATER_TIMESTAMP,
            'toid,fromid,id\n"a","b\\q",1\n"a\\",b,1\na"b,c,1\n,,\n',
        ),
        ("again/person.csv", timestamp_at(0), '\ufeffid,age\r\n\r\n"top",1\r\n'),
        ("odd/person.bad.txt", LATER_TIMESTAMP, "id,id\n1,2\n"),
        ("odd/person.blank.txt", timestamp_at(0), '\ufeffid,""\n1,2\n'),
        (
            "odd/person.quoted.txt",
            LATER_TIMESTAMP,
            f'"age","id","a,b"\n7,"{LONG_STRING}", \x85\n',
        ),
        ("odd/relation.broken.txt", timestamp_at(0), '"fromid,toid\n1,2\n'),
        ("odd/relation.txt", timestamp_at(0), "\ufeff"),
        ("odd/.profile", timestamp_at(0), "a.b,`c`, d,_bucket\n1,2,3,4\n"),
        ("odd/_only header.txt", LATER_TIMESTAMP, "x,y"),
        ("odd/Person.txt", LATER_TIMESTAMP, "Id\n\ufeffz\n"),
    ],
    "legacy_files": [
        ("odd/a/roster.txt", timestamp_at(0), '"open\n\n\nage,id\n1,"r"\n"bad\n'),
        ("odd/b/roster.txt", timestamp_at(0), "one line only"),
        ("odd/c/roster.txt", timestamp_at(0), ""),
        (
            "odd/a/note.txt",
            timestamp_at(0),
            'remark,id\r\n"a\r\n\r\n\\"b\\\n",1\r\n\r\n"x\ny"\n"",2\n"z"z,3\n"ok",4\n',
        ),
        (
            "odd/b/note.txt",
            timestamp_at(0),
            'id,"two\nlines",remark\n1,2,"\n"\n3,4,"never closed\n5,6,7\n',
        ),
        ("odd/c/note.txt", timestamp_at(0), '"id,remark\n1,2\n'),
        ("odd/d/note.txt.bak", timestamp_at(0), "id,remark\n1,2\n"),
    ],
    "stored_documents": [
        (10**9 + 3 * index + variant, timestamp_at(-(10**6)), name, key, body)
        for index, body in enumerate(BODIES)
        for variant, (name, key) in enumerate(
            [(None, f"odd{index}"), ("", "a%20b"), ("Ann", "%E0%80%80")]
        )
    ],
    "person_changes": [
        (10**9, timestamp_at(0), timestamp_at(0), "upsert", "a b", "Bea", "1"),
        (10**9 + 1, timestamp_at(0), timestamp_at(1), "UPSERT", "a b", None, None),
        (10**9 + 1, timestamp_at(0), timestamp_at(1), "UPSERT", "a b", None, None),
        (10**9 + 2, timestamp_at(5), timestamp_at(5), "delete", "gone", "Stale", None),
        (10**9 + 3, timestamp_at(4), LATER_TIMESTAMP, "upsert", "gone", "Late", "2"),
        (10**9 + 4, timestamp_at(0), timestamp_at(3600), "upsert", "new", "New", "3"),
        (10**9 + 5, timestamp_at(1), timestamp_at(3601), "delete", "new", None, None),
        (10**9 + 6, timestamp_at(2), LATER_TIMESTAMP, "upsert", "new", "New", "3"),
        (10**9 + 7, timestamp_at(0), timestamp_at(0), "upsert", None, "Nameless", "4"),
        (10**9 + 8, timestamp_at(0), timestamp_at(0), "upsert", "", "", ""),
    ],
    "relation_changes": [
        (10**9, timestamp_at(0), timestamp_at(0), "upsert", "new", "a b", "knows"),
        (
            10**9 + 1,
            timestamp_at(1),
            timestamp_at(-0.000001),
            "upsert",
            "new",
            "a",
            None,
        ),
        (10**9 + 2, timestamp_at(0), timestamp_at(7200), "delete", "a", "d", None),
        (
            10**9 + 3,
            timestamp_at(0),
            timestamp_at(7200.000001),
            "other",
            "a",
            "d",
            "follows",
        ),
        (10**9 + 4, timestamp_at(-1), LATER_TIMESTAMP, "delete", "a", "d", "follows"),
        (10**9 + 4, timestamp_at(-1), LATER_TIMESTAMP, "delete", "a", "d", "follows"),
        (10**9 + 5, timestamp_at(0), timestamp_at(0), "upsert", None, None, None),
        (
            10**9 + 6,
            timestamp_at(0),
            timestamp_at(0),
            "delete",
            "",
            "unheard of",
            "follows",
        ),
        *(
            (
                10**9 + 10 + n,
                timestamp_at(299.5 * n),
                LATER_TIMESTAMP if n == 5 else timestamp_at(0),
                "upsert",
                "",
                "a",
                "",
            )
            for n in range(10)
        ),
        (
            10**9 + 20,
            timestamp_at(299.5 * 9 + 300),
            timestamp_at(0),
            "upsert",
            "",
            "a",
            "",
        ),
    ],
    "resources": [
        (
            f"{DATABASE_RESOURCE_ID}/{resource_type}-{index}",
            "odd",
            None if index % 2 else "g",
            resource_type,
            settings,
        )
        for index, settings in enumerate(SETTINGS)
        for resource_type in ("database", "vault")
    ],
    "resource_requests": [
        (
            10**9 + index,
            timestamp_at(index // 3),
            LATER_TIMESTAMP - timedelta(index),
            f"{DATABASE_RESOURCE_ID}/database-{index % 2}",
            "database",
            settings,
        )
        for index, settings in enumerate(SETTINGS)
    ],
    "policy_assignments": [
        (10**9, f"{DATABASE_RESOURCE_ID}/database-1", "Audit"),
        (10**9 + 1, f"{DATABASE_RESOURCE_ID}/database-1", "Disabled"),
        (10**9 + 2, f"{DATABASE_RESOURCE_ID}/database-0", "audit"),
        (10**9 + 3, "/subscriptions/od", None),
        (10**9 + 4, "/subscriptions/odd/", None),
    ],
    "customer": [(-1, None)],
    "supplier": [(-1, "a/b")],
    "orders": [(-1, -1), (-2, None)],
    "lineitem": [(-1, 1, -1), (-1, 1, None), (-2, 1, -1), (-3, 1, -1)],
}
