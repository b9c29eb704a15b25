"""Seven made-up posts covering the text, time and author rules, plus dirty records.

All names and texts are invented for the tests.
"""

SEVEN_POSTS = [
    {"id": 1, "created_at": "Mon Jan 01 04:10:00 +0000 2024", "user": {"screen_name": "u_a"},
     "text": "Flu season! the flu, the FLU.", "entities": {"hashtags": [{"text": "Flu"}, {"text": "flu"}]}},
    {"id": 2, "created_at": "Mon Jan 01 04:20:00 +0000 2024", "user": {"screen_name": "u_a"}, "text": "cut",
     "extended_tweet": {"full_text": "'Zika' and zika? ... ..."}, "entities": {"hashtags": [{"text": "Flu"}]}},
    {"id": 3, "created_at": "Mon Jan 01 04:59:59 +0000 2024", "user": {"screen_name": "u_b"}, "text": "RT",
     "retweeted_status": {"truncated": False, "text": "ebola news"}, "entities": {"hashtags": []}},
    {"id": 4, "created_at": "Mon Jan 01 05:00:00 +0000 2024", "user": {"screen_name": "u_a"}, "text": "RT",
     "retweeted_status": {"truncated": True, "text": "cut", "extended_tweet": {"full_text": "measles #hidden café"}},
     "quoted_status": {"truncated": False, "text": "unused"}, "entities": {"hashtags": []}},
    {"id": 5, "created_at": "Mon Jan 01 05:30:00 +0000 2024", "user": {"screen_name": "u_c"}, "text": "my headache",
     "quoted_status": {"truncated": True, "text": "cut", "extended_tweet": {"full_text": "flu again"}},
     "entities": {"hashtags": []}},
    {"id": 6, "created_at": "Mon Jan 01 05:45:00 +0000 2024", "user": {"screen_name": "u_b"}, "text": "trump comment",
     "quoted_status": {"truncated": False, "text": "diarrhea"}, "entities": {"hashtags": []}},
    {"id": 7, "created_at": "Mon Jan 01 18:00:00 +0000 2024", "user": {"screen_name": "u_c"}, "text": "nothing here",
     "entities": {"hashtags": []}},
]

RESOLVED = {
    1: "Flu season! the flu, the FLU.",
    2: "'Zika' and zika? ... ...",
    3: "ebola news",
    4: "measles #hidden café",
    5: "my headache:flu again",
    6: "diarrhea",
    7: "nothing here",
}
