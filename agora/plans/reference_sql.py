"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is an independent, set-based statement of one query over the
tables registered as views under their own names. The test suite runs these
in DuckDB and compares them with the Spark jobs row for row.
"""

# White space at either end of a text, Unicode spaces included (RE2 syntax).
_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _tag_entries(table: str, id_col: str, lower: bool) -> str:
    tag = _trim("t.tag")
    if lower:
        tag = f"lower({tag})"
    return f"""
    SELECT {id_col} AS id, pos AS raw_pos, {tag} AS tag
    FROM (SELECT {id_col}, unnest(string_split(hashtags, ',')) AS tag,
                 generate_subscripts(string_split(hashtags, ','), 1) AS pos
          FROM {table} WHERE hashtags IS NOT NULL) t
    """


LIKE_COUNTS_SQL = """
SELECT p.post_id, coalesce(l.n, 0)::BIGINT AS likes
FROM posts p LEFT JOIN (SELECT post_id, count(*) AS n FROM likes GROUP BY post_id) l
  ON p.post_id = l.post_id
"""

POST_TAGS_SQL = f"""
SELECT id AS post_id, (row_number() OVER (PARTITION BY id ORDER BY raw_pos))::INT AS position, tag
FROM ({_tag_entries('posts', 'post_id', False)}) e WHERE tag <> ''
"""

USER_INTERESTS_SQL = f"""
SELECT id AS user_id, (row_number() OVER (PARTITION BY id ORDER BY raw_pos))::INT AS position, tag
FROM ({_tag_entries('users', 'user_id', False)}) e WHERE tag <> ''
"""

POPULAR_HASHTAGS_SQL = f"""
SELECT (row_number() OVER (ORDER BY uses DESC, tag COLLATE "C"))::INT AS position, tag, uses
FROM (SELECT tag, count(*)::BIGINT AS uses
      FROM ({_tag_entries('posts', 'post_id', False)}) e WHERE tag <> '' GROUP BY tag) c
QUALIFY position <= 15
"""

TAG_MATCHES_SQL = f"""
SELECT DISTINCT u.id AS user_id, p.id AS post_id
FROM ({_tag_entries('users', 'user_id', True)}) u
JOIN ({_tag_entries('posts', 'post_id', True)}) p ON u.tag = p.tag
WHERE u.tag <> '' AND u.id IS NOT NULL AND p.id IS NOT NULL
"""

ENGAGEMENTS_SQL = """
SELECT DISTINCT user_id, post_id FROM (
  SELECT user_id, post_id FROM posts UNION ALL SELECT user_id, post_id FROM likes)
WHERE user_id IS NOT NULL AND post_id IS NOT NULL
"""

FOLLOW_SINKS_SQL = """
SELECT DISTINCT followed AS user_id FROM friends
WHERE followed IS NOT NULL AND follower IS NOT NULL
  AND followed NOT IN (SELECT follower FROM friends WHERE follower IS NOT NULL AND followed IS NOT NULL)
"""

GRAPH_SUMMARY_SQL = """
WITH e AS (SELECT followed, follower FROM friends WHERE followed IS NOT NULL AND follower IS NOT NULL)
SELECT (SELECT count(*) FROM (SELECT followed FROM e UNION SELECT follower FROM e))::BIGINT AS nodes,
       (SELECT count(*) FROM (SELECT DISTINCT followed, follower FROM e))::BIGINT AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT followed FROM e
                              WHERE followed NOT IN (SELECT follower FROM e)))::BIGINT AS sinks
"""

FRIEND_SUGGESTIONS_SQL = """
WITH e AS (SELECT follower AS src, followed AS dst FROM friends
           WHERE followed IS NOT NULL AND follower IS NOT NULL)
SELECT a.src AS user_id, b.dst AS recommendation, count(*)::BIGINT AS strength
FROM e a JOIN e b ON a.dst = b.src
WHERE a.src <> b.dst
  AND NOT EXISTS (SELECT 1 FROM e x WHERE x.src = a.src AND x.dst = b.dst)
GROUP BY a.src, b.dst
"""

NAMED_SUGGESTIONS_SQL = f"""
SELECT s.user_id, s.recommendation, u.username, s.strength
FROM ({FRIEND_SUGGESTIONS_SQL}) s JOIN users u ON u.user_id = s.recommendation
"""

FRIEND_LISTS_SQL = """
SELECT DISTINCT f.follower AS user_id, f.followed AS friend_id, u.username
FROM friends f JOIN users u ON u.user_id = f.followed
WHERE f.follower IS NOT NULL
"""

ROOM_ROSTERS_SQL = """
SELECT room_id, list_sort(list(DISTINCT user_id)) AS member_ids, count(DISTINCT user_id)::INT AS size
FROM chat_members GROUP BY room_id
"""

DIRECT_ROOMS_SQL = """
SELECT room_id, min(user_id) AS user_a, max(user_id) AS user_b
FROM chat_members GROUP BY room_id HAVING count(DISTINCT user_id) = 2
"""

ROOMS_WITH_SAME_MEMBERS_SQL = """
WITH r AS (SELECT room_id, list_sort(list(DISTINCT user_id)) AS m FROM chat_members GROUP BY room_id)
SELECT a.room_id AS room_a, b.room_id AS room_b, len(a.m)::INT AS size
FROM r a JOIN r b ON a.m = b.m AND a.room_id < b.room_id
"""

LATEST_MESSAGES_SQL = """
SELECT m.room_id, m.message_id, m.sender_id, u.username, m.content, m.sent_at
FROM (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY sent_at DESC, message_id DESC) AS r
      FROM chat_messages) m
LEFT JOIN users u ON u.user_id = m.sender_id
WHERE m.r = 1
"""

ROOM_HISTORY_SQL = """
SELECT m.room_id,
       row_number() OVER (PARTITION BY m.room_id ORDER BY m.sent_at, m.message_id)::BIGINT AS position,
       m.message_id, m.sender_id, u.username, m.content, m.sent_at
FROM chat_messages m JOIN users u ON u.user_id = m.sender_id
"""

VALIDATE_POSTS_SQL = f"""
SELECT post_id, reason IS NULL AS is_valid, reason AS reject_reason FROM (
  SELECT post_id, CASE
    WHEN text_content IS NULL OR {_trim('text_content')} = '' THEN 'blank'
    WHEN NOT regexp_full_match(text_content, '[A-Za-z0-9 .?,_]*') THEN 'bad_characters'
  END AS reason FROM posts)
"""

VALIDATE_COMMENTS_SQL = f"""
SELECT comment_id, reason IS NULL AS is_valid, reason AS reject_reason FROM (
  SELECT c.comment_id, CASE
    WHEN c.post_id IS NULL OR c.post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL)
      THEN 'missing_post'
    WHEN c.text_content IS NULL OR {_trim('c.text_content')} = '' THEN 'blank'
  END AS reason FROM comments c)
"""


def _year(col: str) -> str:
    t = _trim(col)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}') THEN {t}::INT END"


CLEAN_ACTOR_CATALOG_SQL = f"""
SELECT nconst, primary_name AS name, {_year('birth_year')} AS birth_year,
       {_year('death_year')} AS death_year,
       CASE WHEN starts_with(path, 'raw/') THEN substr(path, 5) ELSE path END AS path
FROM actors
"""

ACTORS_IN_YEARS_SQL = f"""
SELECT nconst, name, birth_year, death_year FROM ({CLEAN_ACTOR_CATALOG_SQL})
WHERE birth_year >= 1950 AND death_year <= 2000
"""

TOGGLE_LIKES_SQL = """
WITH t AS (SELECT post_id, user_id, count(*) AS n
           FROM (SELECT DISTINCT ON (seq) * FROM user_actions WHERE action = 'like')
           WHERE user_id IS NOT NULL AND post_id IS NOT NULL GROUP BY post_id, user_id),
     s AS (SELECT DISTINCT post_id, user_id, 1 AS liked FROM likes)
SELECT coalesce(s.post_id, t.post_id) AS post_id, coalesce(s.user_id, t.user_id) AS user_id
FROM s FULL JOIN t ON s.post_id = t.post_id AND s.user_id = t.user_id
WHERE (coalesce(s.liked, 0) + coalesce(t.n, 0)) % 2 = 1
"""

AUTHOR_TIMELINES_SQL = """
SELECT user_id, username, position, post_id, text_content, image_url, hashtags FROM (
  SELECT p.user_id, u.username,
         (row_number() OVER (PARTITION BY p.user_id ORDER BY p.post_id DESC))::INT AS position,
         p.post_id, p.text_content, p.image_url, p.hashtags
  FROM posts p JOIN users u ON u.user_id = p.user_id)
WHERE position <= 1000
"""

VISIBLE_POSTS_SQL = f"""
WITH v AS (SELECT user_id AS viewer_id FROM users WHERE user_id IS NOT NULL)
SELECT DISTINCT viewer_id, post_id FROM (
  SELECT v.viewer_id, p.post_id FROM v JOIN posts p ON p.user_id = v.viewer_id
  UNION ALL
  SELECT v.viewer_id, p.post_id FROM v JOIN friends f ON f.follower = v.viewer_id
    JOIN posts p ON p.user_id = f.followed
  UNION ALL
  SELECT user_id, post_id FROM ({TAG_MATCHES_SQL}) tm WHERE user_id IN (SELECT viewer_id FROM v)
  UNION ALL
  SELECT v.viewer_id, p.post_id FROM v, posts p WHERE p.source = 'FederatedPosts')
"""

PROFILE_LOOKUP_SQL = f"""
SELECT r.seq, u.user_id, u.username, u.hashtags, u.linked_nconst, u.profile_photo, u.selfie_photo,
       u.first_name, u.last_name, u.birthday, u.email, u.affiliation
FROM (SELECT DISTINCT ON (seq) seq, target_name FROM user_actions
      WHERE action = 'view_profile' AND target_name IS NOT NULL) r
JOIN users u ON lower({_trim('u.username')}) = lower({_trim('r.target_name')})
"""

FACE_COLLECTION_SQL = """
SELECT face_id, image_path, face_no, confidence, embedding, detected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY face_id ORDER BY detected_at) AS r
  FROM face_vectors WHERE embedding IS NOT NULL)
WHERE r = 1
"""

POST_COMMENTS_SQL = """
SELECT p.post_id,
       coalesce(c.comments, []::STRUCT(comment_id BIGINT, parent_id BIGINT, username VARCHAR,
                                       text_content VARCHAR)[]) AS comments
FROM posts p LEFT JOIN (
  SELECT c.post_id,
         list({'comment_id': c.comment_id, 'parent_id': c.parent_id, 'username': u.username,
               'text_content': c.text_content} ORDER BY c.comment_id) AS comments
  FROM comments c JOIN users u ON u.user_id = c.user_id
  WHERE u.username IS NOT NULL AND c.text_content IS NOT NULL
  GROUP BY c.post_id) c ON c.post_id = p.post_id
"""

INBOXES_SQL = """
WITH m AS (SELECT cm.room_id, cm.user_id FROM chat_members cm
           WHERE cm.room_id IN (SELECT room_id FROM chat_rooms)),
     last AS (SELECT m.room_id, m.message_id, m.sender_id, u.username, m.content, m.sent_at
              FROM (SELECT *, row_number() OVER (PARTITION BY room_id
                                                 ORDER BY sent_at DESC, message_id DESC) AS r
                    FROM chat_messages) m
              LEFT JOIN users u ON u.user_id = m.sender_id WHERE m.r = 1)
SELECT m.user_id, m.room_id, r.room_name, coalesce(r.is_group_chat, false) AS is_group_chat,
       coalesce((SELECT list({'user_id': o.user_id, 'username': u.username} ORDER BY o.user_id)
                 FROM m o LEFT JOIN users u ON u.user_id = o.user_id
                 WHERE o.room_id = m.room_id AND o.user_id <> m.user_id),
                []::STRUCT(user_id BIGINT, username VARCHAR)[]) AS members,
       CASE WHEN l.message_id IS NOT NULL THEN
         {'message_id': l.message_id, 'sender_id': l.sender_id, 'username': l.username,
          'content': l.content, 'sent_at': l.sent_at} END AS last_message
FROM m JOIN chat_rooms r ON r.room_id = m.room_id LEFT JOIN last l ON l.room_id = m.room_id
"""

UPDATE_PROFILES_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (seq) * FROM user_actions
            WHERE action IN ('update_email', 'save_selfie')),
     ok AS (SELECT * FROM ch WHERE user_id IN (SELECT user_id FROM users)
            AND body IS NOT NULL AND {_trim('body')} <> ''),
     em AS (SELECT user_id, arg_max(body, seq) AS v FROM ok WHERE action = 'update_email' GROUP BY user_id),
     se AS (SELECT user_id, arg_max(body, seq) AS v FROM ok WHERE action = 'save_selfie' GROUP BY user_id)
SELECT u.user_id, u.username, u.hashtags, u.linked_nconst, u.profile_photo,
       coalesce(se.v, u.selfie_photo) AS selfie_photo, u.first_name, u.last_name, u.birthday,
       coalesce(em.v, u.email) AS email, u.affiliation
FROM users u LEFT JOIN em ON em.user_id = u.user_id LEFT JOIN se ON se.user_id = u.user_id
"""

CREATE_POSTS_SQL = f"""
WITH rq AS (SELECT DISTINCT ON (seq) * FROM user_actions WHERE action = 'create_post'),
     ok AS (SELECT * FROM rq WHERE user_id IN (SELECT user_id FROM users)
            AND body IS NOT NULL AND {_trim('body')} <> ''
            AND regexp_full_match(body, '[A-Za-z0-9 .?,_]*'))
SELECT seq, (SELECT max(post_id) FROM posts) + row_number() OVER (ORDER BY seq) AS post_id, user_id,
       CASE WHEN coalesce(json_extract_string(details, '$.image_key'), '') <> ''
            THEN 'https://media.example.com/' || json_extract_string(details, '$.image_key') END
         AS image_url,
       body AS text_content, json_extract_string(details, '$.hashtags') AS hashtags,
       'local' AS source
FROM ok
"""

CREATE_COMMENTS_SQL = f"""
WITH rq AS (SELECT DISTINCT ON (seq) * FROM user_actions WHERE action = 'comment'),
     ok AS (SELECT * FROM rq WHERE post_id IN (SELECT post_id FROM posts)
            AND user_id IN (SELECT user_id FROM users)
            AND body IS NOT NULL AND {_trim('body')} <> '')
SELECT seq, (SELECT max(comment_id) FROM comments) + row_number() OVER (ORDER BY seq) AS comment_id,
       post_id,
       CASE WHEN json_type(try_cast(details AS JSON), '$.parent_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract(try_cast(details AS JSON), '$.parent_id') AS BIGINT)
            ELSE -1 END AS parent_id,
       user_id, body AS text_content
FROM ok
"""

STORE_CHAT_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) * FROM user_actions WHERE action = 'send_message'),
     r AS (SELECT *, try_cast(nullif(regexp_extract(room_ref, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT)
                     AS room_id FROM m)
SELECT r.seq, r.room_id, r.user_id AS sender_id, coalesce(u.username, 'Unknown User') AS username,
       r.body AS content, r.ts AS sent_at
FROM r LEFT JOIN users u ON u.user_id = r.user_id
WHERE r.room_id IS NOT NULL
"""

LATEST_MESSAGES_STREAM_SQL = f"""
SELECT room_id, seq, sender_id, username, content, sent_at FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY sent_at DESC, seq DESC) AS r
  FROM ({STORE_CHAT_MESSAGES_SQL}))
WHERE r = 1
"""

LEAVE_ROOMS_SQL = """
WITH l AS (SELECT DISTINCT try_cast(nullif(regexp_extract(room_ref, '^\\s*([+-]?[0-9]+)', 1), '')
                                    AS BIGINT) AS room_id, user_id
           FROM user_actions WHERE action = 'leave_chat' AND user_id IS NOT NULL)
SELECT m.room_id, m.user_id, m.joined_at FROM chat_members m
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.room_id = m.room_id AND l.user_id = m.user_id)
"""

FACE_INDEX_SQL = f"""
WITH cat AS (SELECT nconst, primary_name AS name, {_year('birth_year')} AS birth_year,
                    {_year('death_year')} AS death_year,
                    CASE WHEN starts_with(path, 'raw/') THEN substr(path, 5) ELSE path END AS path
             FROM actors WHERE path IS NOT NULL),
     best AS (SELECT image_path, embedding FROM (
                SELECT *, row_number() OVER (PARTITION BY image_path
                                             ORDER BY face_no, face_id, detected_at) AS r
                FROM face_vectors WHERE confidence >= 0.5 AND embedding IS NOT NULL) WHERE r = 1)
SELECT (row_number() OVER (ORDER BY cat.nconst) - 1)::BIGINT AS id, cat.nconst, cat.name,
       cat.birth_year, cat.death_year, cat.path, best.embedding
FROM cat JOIN best ON best.image_path = cat.path
"""

EMBEDDINGS_BY_NAME_SQL = f"""
WITH first AS (SELECT primary_name AS name, min(nconst) AS nconst FROM actors
               WHERE primary_name IS NOT NULL GROUP BY primary_name)
SELECT f.name, f.nconst, CASE WHEN i.embedding IS NOT NULL THEN 'ok' ELSE 'no_face' END AS status,
       i.embedding
FROM first f LEFT JOIN ({FACE_INDEX_SQL}) i ON i.nconst = f.nconst
"""


PRESENCE_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) * FROM user_actions WHERE action IN ('connect', 'disconnect')),
     conn AS (SELECT user_id, arg_max(socket_id, seq) AS socket_id, max(seq) AS cseq FROM ev
              WHERE action = 'connect' AND user_id IS NOT NULL AND socket_id IS NOT NULL
              GROUP BY user_id)
SELECT c.user_id, c.socket_id FROM conn c
WHERE NOT EXISTS (SELECT 1 FROM ev d WHERE d.action = 'disconnect' AND d.socket_id = c.socket_id
                  AND d.seq > c.cseq)
"""

ONLINE_FRIENDS_SQL = f"""
SELECT DISTINCT f.follower AS user_id, f.followed AS friend_id, u.username, o.socket_id
FROM friends f JOIN users u ON u.user_id = f.followed JOIN ({PRESENCE_SQL}) o ON o.user_id = f.followed
WHERE f.follower IS NOT NULL
"""

_INVITES = """
SELECT seq, user_id AS sender_id, target_id AS receiver_id,
       try_cast(nullif(regexp_extract(room_ref, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS room_id
FROM (SELECT DISTINCT ON (seq) * FROM user_actions WHERE action IN ('send_invite', 'invite_to_group'))
"""

VALIDATE_INVITES_SQL = f"""
WITH inv AS ({_INVITES}),
     sets AS (SELECT room_id, list_sort(list(DISTINCT user_id)) AS m FROM chat_members GROUP BY room_id),
     judged AS (
       SELECT i.*, CASE
         WHEN i.sender_id IS NULL OR i.receiver_id IS NULL THEN 'missing_id'
         WHEN i.sender_id = i.receiver_id THEN 'self_invite'
         WHEN i.room_id IS NULL AND EXISTS (
              SELECT 1 FROM sets s WHERE s.m = list_sort([i.sender_id, i.receiver_id])) THEN 'chat_exists'
         WHEN i.room_id IS NOT NULL AND EXISTS (
              SELECT 1 FROM chat_members c WHERE c.room_id = i.room_id AND c.user_id = i.receiver_id)
           THEN 'already_member'
         WHEN i.room_id IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM chat_members c WHERE c.room_id = i.room_id AND c.user_id = i.sender_id)
           THEN 'not_member'
         WHEN i.room_id IS NOT NULL AND EXISTS (
              SELECT 1 FROM sets s WHERE s.m = list_sort(list_append(
                  coalesce((SELECT m FROM sets x WHERE x.room_id = i.room_id), []), i.receiver_id)))
           THEN 'duplicate_group'
       END AS reason
       FROM inv i)
SELECT seq, sender_id, receiver_id, room_id, reason IS NULL AS is_valid, reason FROM judged
"""

RECORD_INVITES_SQL = f"""
SELECT sender_id, receiver_id, room_id, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY sender_id, receiver_id ORDER BY seq) AS r
  FROM ({VALIDATE_INVITES_SQL}) WHERE is_valid)
WHERE r = 1
"""

REGISTER_USERS_SQL = f"""
WITH su AS (SELECT DISTINCT ON (seq) seq, details FROM user_actions WHERE action = 'register'),
     p AS (SELECT seq, try_cast(details AS JSON) AS j FROM su),
     ok AS (SELECT seq, j, j->>'$.username' AS username FROM p
            WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
              AND j->>'$.username' IS NOT NULL AND {_trim("j->>'$.username'")} <> ''
              AND lower(j->>'$.username') NOT IN
                  (SELECT lower(username) FROM users WHERE username IS NOT NULL)),
     firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lower(username) ORDER BY seq) AS r
                               FROM ok) WHERE r = 1)
SELECT seq, (SELECT max(user_id) FROM users) + row_number() OVER (ORDER BY seq) AS user_id, username,
       coalesce(j->>'$.first_name', '') AS first_name, coalesce(j->>'$.last_name', '') AS last_name,
       coalesce(j->>'$.email', '') AS email,
       CASE WHEN regexp_full_match(j->>'$.birthday', '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN try_cast(j->>'$.birthday' AS DATE) END AS birthday,
       coalesce(j->>'$.affiliation', '') AS affiliation, coalesce(j->>'$.hashtags', '') AS hashtags
FROM firsts
"""

TEXT_NEIGHBOURS_SQL = """
WITH e AS (SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL),
     d AS (SELECT a.vec_id, b.vec_id AS neighbour_id,
                  list_sum(list_transform(list_zip(a.embedding, b.embedding),
                           lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE))) AS distance
           FROM e a JOIN e b ON a.vec_id <> b.vec_id AND len(a.embedding) = len(b.embedding))
SELECT vec_id, rank::INT AS rank, neighbour_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id) AS rank FROM d)
WHERE rank <= 5
"""


def _str_field(path: str) -> str:
    return f"(json_type(j, '{path}') = 'VARCHAR' AND (j->>'{path}') <> '')"


PARSE_FEDERATED_POSTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset,
                  try_cast(value AS JSON) AS j
           FROM post_stream WHERE topic = 'FederatedPosts')
SELECT topic, kafka_partition, kafka_offset, j->>'$.post_json.username' AS username,
       j->>'$.post_json.source_site' AS source_site,
       (j->>'$.post_json.username') || ' on ' || (j->>'$.post_json.source_site') || ': '
         || (j->>'$.post_json.post_text') AS text_content,
       CASE WHEN json_type(j, '$.post_json.attach') = 'VARCHAR' THEN j->>'$.post_json.attach'
            WHEN json_type(j, '$.post_json.attach') = 'OBJECT'
             AND json_type(j, '$.post_json.attach.url') = 'VARCHAR' THEN j->>'$.post_json.attach.url'
       END AS image_url,
       'FederatedPosts' AS source
FROM r
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.post_json') = 'OBJECT'
  AND {_str_field('$.post_json.username')} AND {_str_field('$.post_json.post_text')}
  AND {_str_field('$.post_json.content_type')} AND {_str_field('$.post_json.source_site')}
"""

PARSE_BLUESKY_POSTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset,
                  try_cast(value AS JSON) AS j
           FROM post_stream WHERE topic = 'Bluesky-Kafka')
SELECT topic, kafka_partition, kafka_offset, j->>'$.author.displayName' AS username,
       j->>'$.source_site' AS source_site,
       (j->>'$.author.displayName') || ' on BlueSky: ' || (j->>'$.post_text') AS text_content,
       CASE WHEN {_str_field('$.uri')} THEN j->>'$.uri' END AS image_url,
       'BlueSky' AS source
FROM r
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
  AND {_str_field('$.username')} AND {_str_field('$.post_text')}
  AND {_str_field('$.content_type')} AND {_str_field('$.source_site')}
  AND {_str_field('$.author.displayName')}
"""


ORACLE_SQL: dict[str, str] = {
    "like_counts": LIKE_COUNTS_SQL,
    "post_tags": POST_TAGS_SQL,
    "user_interests": USER_INTERESTS_SQL,
    "popular_hashtags": POPULAR_HASHTAGS_SQL,
    "tag_matches": TAG_MATCHES_SQL,
    "engagements": ENGAGEMENTS_SQL,
    "follow_sinks": FOLLOW_SINKS_SQL,
    "graph_summary": GRAPH_SUMMARY_SQL,
    "friend_suggestions": FRIEND_SUGGESTIONS_SQL,
    "named_suggestions": NAMED_SUGGESTIONS_SQL,
    "friend_lists": FRIEND_LISTS_SQL,
    "room_rosters": ROOM_ROSTERS_SQL,
    "direct_rooms": DIRECT_ROOMS_SQL,
    "rooms_with_same_members": ROOMS_WITH_SAME_MEMBERS_SQL,
    "latest_messages": LATEST_MESSAGES_SQL,
    "room_history": ROOM_HISTORY_SQL,
    "validate_posts": VALIDATE_POSTS_SQL,
    "validate_comments": VALIDATE_COMMENTS_SQL,
    "clean_actor_catalog": CLEAN_ACTOR_CATALOG_SQL,
    "actors_in_years": ACTORS_IN_YEARS_SQL,
    "toggle_likes": TOGGLE_LIKES_SQL,
    "author_timelines": AUTHOR_TIMELINES_SQL,
    "visible_posts": VISIBLE_POSTS_SQL,
    "profile_lookup": PROFILE_LOOKUP_SQL,
    "face_collection": FACE_COLLECTION_SQL,
    "post_comments": POST_COMMENTS_SQL,
    "inboxes": INBOXES_SQL,
    "update_profiles": UPDATE_PROFILES_SQL,
    "create_posts": CREATE_POSTS_SQL,
    "create_comments": CREATE_COMMENTS_SQL,
    "store_chat_messages": STORE_CHAT_MESSAGES_SQL,
    "latest_messages_stream": LATEST_MESSAGES_STREAM_SQL,
    "leave_rooms": LEAVE_ROOMS_SQL,
    "build_face_index": FACE_INDEX_SQL,
    "embeddings_by_name": EMBEDDINGS_BY_NAME_SQL,
    "presence": PRESENCE_SQL,
    "online_friends": ONLINE_FRIENDS_SQL,
    "validate_invites": VALIDATE_INVITES_SQL,
    "record_invites": RECORD_INVITES_SQL,
    "register_users": REGISTER_USERS_SQL,
    "text_neighbours": TEXT_NEIGHBOURS_SQL,
    "parse_federated_posts": PARSE_FEDERATED_POSTS_SQL,
    "parse_bluesky_posts": PARSE_BLUESKY_POSTS_SQL,
}
