"""Tell hosts of adult, gambling, advertising and other junk sites by their names.

Each category has three lists:

- ``domains``: known sites; they list the domain and all its subdomains.
- ``parts``: letters that mark a host wherever they stand in its name.
- ``words``: short or common letters that mark a host only as a whole word, that
  is, between dots, hyphens, underscores, digits and the name's ends.  As a last
  word they also cover top-level domains such as ``.casino``.

Entries of ``parts`` and ``words`` are regular expressions; look-arounds keep out
ordinary names that contain the same letters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class Category:
    name: str
    domains: str
    parts: str
    words: str


CATEGORIES = (
    Category(
        "adult",
        domains="""pornhub.com xvideos.com xnxx.com xhamster.com redtube.com youporn.com tube8.com spankbang.com chaturbate.com
            stripchat.com livejasmin.com bongacams.com cam4.com camsoda.com myfreecams.com onlyfans.com fansly.com brazzers.com
            adultfriendfinder.com ashleymadison.com eporner.com beeg.com motherless.com hentaihaven.xxx nhentai.net rule34.xxx
            playboy.com hustler.com penthouse.com literotica.com f95zone.to""",
        parts="porn(?!ic) xxx hentai escort(?!ed) milf blowjob handjob gangbang bukkake cumshot creampie camgirl sexcam sexchat sexshop sexvideo "
            "sextube freesex livesex fetish nudist onlyfans stripclub striptease hotgirls nakedgirls adultvideo adultdating hookup",
        words="adults?(?![-_.]?(?:education|learn|literacy|care|health|school|social|protect|support|services)) sex sexy sexo sexe nude nudes "
            "naked erotic erotica erotik webcams? camsex bdsm boobs tits pussy horny slut sluts whores? swingers? incest nsfw stripper strippers lolita",
    ),
    Category(
        "gambling",
        domains="""bet365.com williamhill.com ladbrokes.com betfair.com paddypower.com bwin.com unibet.com 888.com pokerstars.com partypoker.com
            draftkings.com fanduel.com betway.com 1xbet.com stake.com bovada.lv pinnacle.com betsson.com leovegas.com betmgm.com coral.co.uk
            skybet.com 22bet.com melbet.com parimatch.com tipico.de dafabet.com sbobet.com roobet.com""",
        parts="casino gambling betting(?!en) sportsbook bookmaker jackpot roulette blackjack baccarat freespins freebets? onlinepoker pokeronline "
            "onlineslots slotmachine slotonline sportsbet betonline wager(?!ing-?law) togel sbobet 1xbet",
        words="bet bets bettor gamble gambler poker slots? bingo lotto lottery craps keno odds bookie bookies punters?",
    ),
    Category(
        "advertising",
        domains="""doubleclick.net googlesyndication.com googleadservices.com googletagservices.com google-analytics.com googletagmanager.com
            adnxs.com adsrvr.org amazon-adsystem.com criteo.com criteo.net taboola.com outbrain.com rubiconproject.com pubmatic.com openx.net
            casalemedia.com indexww.com smartadserver.com adform.net bidswitch.net mathtag.com scorecardresearch.com quantserve.com
            moatads.com advertising.com adcolony.com applovin.com unityads.unity3d.com popads.net popcash.net propellerads.com exoclick.com
            trafficjunky.net juicyads.com revcontent.com mgid.com zedo.com media.net yieldmo.com sharethrough.com teads.tv hotjar.com
            bluekai.com demdex.net krxd.net rlcdn.com serving-sys.com flashtalking.com adroll.com 2mdn.net chartbeat.com""",
        parts="adserv adserver adsystem adnetwork adtrack adclick adexchange adtech(?!nology) adsense adwords advertis popunder popads clickbank "
            "doubleclick clicktrack trackclick trackingpixel pixeltrack affiliatelink webtrekk banneradv bannerads",
        words="ad(?=[-_.0-9]) ads adv(?=[-_.0-9]) adx(?=[-_.0-9]) advert adverts banners? popups? affiliates? sponsored clicktracker telemetry beacons? pixel(?=[.0-9])",
    ),
    Category(
        "fraud and spam",
        domains="",
        parts="spam (?<!s)pills viagra cialis(?!t) levitra kamagra warez payday keygen getrich quickcash easymoney fastcash replicawatch "
            "weightlossmiracle freeiphone essaywriter buyfollowers",
        words="pill crackz nulled serialz phentermine tramadol xanax",
    ),
)


def junk_pattern() -> str:
    """One regular expression that finds a junk host, in lower case and with or without a port."""
    every = lambda field: "|".join(x for c in CATEGORIES for x in getattr(c, field).split())
    domains = "|".join(re.escape(x) for c in CATEGORIES for x in c.domains.split())
    return rf"(?:^|[.@])(?:{domains})\.?(?::\d*)?$|(?<![a-z])(?:{every('words')})(?![a-z])|{every('parts')}"


def is_junk(host: Column) -> Column:
    return host.rlike(junk_pattern())
